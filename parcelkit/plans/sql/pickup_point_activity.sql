-- Distinct parcels dropped at and delivered to each pickup point over the last 36 months.
WITH points AS (
    SELECT DISTINCT country || '-' || code AS location_code, type AS pickup_type
    FROM pickup_locations WHERE type IN ('PUDO', 'LOCKER')
),
recent AS (
    SELECT * FROM parcel_events
    WHERE id IS NOT NULL AND creation_date >= TIMESTAMP '2021-10-31 00:00:00'
),
dropped AS (SELECT pickup_point_code AS code, COUNT(DISTINCT id) AS n FROM recent GROUP BY 1),
delivered AS (SELECT delivery_point_code AS code, COUNT(DISTINCT id) AS n FROM recent GROUP BY 1)
SELECT p.location_code, p.pickup_type,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS dropped_parcels,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS delivered_parcels
FROM points p
LEFT JOIN dropped d ON d.code = p.location_code
LEFT JOIN delivered v ON v.code = p.location_code
