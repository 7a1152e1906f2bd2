-- Distinct pickup-point codes of staffed points and lockers, with their type.
SELECT DISTINCT country || '-' || code AS location_code, type AS pickup_type
FROM pickup_locations
WHERE type IN ('PUDO', 'LOCKER')
