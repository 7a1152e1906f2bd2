-- Share of delivered rows with a sender city, per sender department and country.
WITH counts AS (
    SELECT substr(sender_postal_code, 1, 2) AS department, sender_country AS country,
           COUNT(sender_city) AS n
    FROM parcel_snapshot
    WHERE event_type = 'ParcelDelivered'
      AND sender_postal_code IS NOT NULL
      AND NOT starts_with(sender_postal_code, '@')
    GROUP BY 1, 2
),
total AS (SELECT SUM(n) AS total FROM counts)
SELECT department, country,
       CAST((20000 * n + total) // (2 * NULLIF(total, 0)) AS DOUBLE) / 100 AS percentage
FROM counts, total
