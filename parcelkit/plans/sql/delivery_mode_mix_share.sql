-- Share of delivered shipments that used only PUDO, only APM, or both.
WITH shipments AS (
    SELECT shipping_id,
           BOOL_OR(delivery_mode = 'PUDO') AS pudo,
           BOOL_OR(delivery_mode = 'APM') AS apm
    FROM parcel_snapshot
    WHERE event_type = 'ParcelDelivered'
      AND delivery_mode IN ('PUDO', 'APM')
      AND first_event_date >= TIMESTAMP '2022-10-31 00:00:00'
    GROUP BY shipping_id
),
counts AS (
    SELECT CASE WHEN pudo AND apm THEN 'Mixed' WHEN pudo THEN 'PUDO' WHEN apm THEN 'APM' ELSE 'Other' END
               AS mode_usage,
           COUNT(*) AS n
    FROM shipments GROUP BY 1
),
total AS (SELECT SUM(n) AS total FROM counts)
SELECT mode_usage, CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM counts, total
