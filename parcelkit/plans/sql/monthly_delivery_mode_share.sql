-- Dominant delivery-mode shares per month of the shipment's first event.
WITH shipments AS (
    SELECT shipping_id, MIN(delivery_mode) AS dominant_mode, MIN(first_event_date) AS first_event_date
    FROM parcel_snapshot
    WHERE event_type = 'ParcelDelivered'
      AND delivery_mode IN ('PUDO', 'APM')
      AND first_event_date >= TIMESTAMP '2022-10-31 00:00:00'
    GROUP BY shipping_id
),
counts AS (
    SELECT strftime(first_event_date, '%Y-%m') AS month, dominant_mode, COUNT(*) AS shipments
    FROM shipments GROUP BY ALL
),
totals AS (SELECT month, SUM(shipments) AS total FROM counts GROUP BY month)
SELECT month, dominant_mode, shipments,
       CAST((20000 * shipments + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM counts JOIN totals USING (month)
