-- Share of delivered rows per French recipient department.
WITH counts AS (
    SELECT substr(recipient_postal_code, 1, 2) AS department, recipient_country AS country, COUNT(*) AS n
    FROM parcel_snapshot
    WHERE event_type = 'ParcelDelivered'
      AND recipient_country = 'FR'
      AND recipient_postal_code IS NOT NULL
      AND NOT starts_with(recipient_postal_code, '@')
    GROUP BY 1, 2
),
total AS (SELECT SUM(n) AS total FROM counts)
SELECT department, country, CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM counts, total
