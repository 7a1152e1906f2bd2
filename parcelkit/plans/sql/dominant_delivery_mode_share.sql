-- Share of delivered shipments by dominant (smallest) delivery mode, last two years.
WITH shipments AS (
    SELECT shipping_id, MIN(delivery_mode) AS dominant_mode
    FROM parcel_snapshot
    WHERE event_type = 'ParcelDelivered'
      AND delivery_mode IN ('PUDO', 'APM')
      AND first_event_date >= TIMESTAMP '2022-10-31 00:00:00'
    GROUP BY shipping_id
),
counts AS (SELECT dominant_mode, COUNT(*) AS n FROM shipments GROUP BY dominant_mode),
total AS (SELECT SUM(n) AS total FROM counts)
SELECT dominant_mode, CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM counts, total
