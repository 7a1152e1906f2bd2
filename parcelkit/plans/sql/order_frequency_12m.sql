-- Delivered French shipments, distinct raw recipient e-mails and their ratio, last twelve months.
WITH stats AS (
    SELECT COUNT(DISTINCT shipping_id) AS a, COUNT(DISTINCT recipient_email) AS b
    FROM parcel_snapshot
    WHERE event_type = 'ParcelDelivered'
      AND event_country = 'FR'
      AND first_event_date >= TIMESTAMP '2023-10-31 00:00:00'
)
SELECT CAST(a AS BIGINT) AS total_orders,
       CAST(b AS BIGINT) AS unique_customers,
       CAST((20 * a + b) // (2 * NULLIF(b, 0)) AS DOUBLE) / 10 AS average_order_frequency
FROM stats
