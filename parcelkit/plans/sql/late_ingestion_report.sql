-- Landing lateness per feed and landing day: rows, rows over 24 hours late, largest lateness in hours.
WITH landed AS (
    SELECT 'announcements' AS feed, ingested_at,
           TRY_CAST(json_extract_string(json, '$.dateAnnonce') AS TIMESTAMP) AS t
    FROM announcements WHERE json_valid(json) AND json_type(json) = 'OBJECT'
    UNION ALL
    SELECT 'shipment_events', ingested_at, TRY_CAST(json_extract_string(json, '$.date') AS TIMESTAMP)
    FROM shipment_events WHERE json_valid(json) AND json_type(json) = 'OBJECT'
)
SELECT feed, CAST(ingested_at AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(t) > 86400000000) AS late_rows,
       MAX((epoch_us(ingested_at) - epoch_us(t)) / 3600000000.0) AS max_lateness_hours
FROM landed WHERE t IS NOT NULL
GROUP BY feed, day
