-- Every landed announcement with the first failing check, NULL when valid.
WITH objects AS (
    SELECT DISTINCT json FROM announcements WHERE json_valid(json) AND json_type(json) = 'OBJECT'
),
fields AS (
    SELECT json,
           json_extract_string(json, '$.codeMarque') AS a,
           json_extract_string(json, '$.numeroExpedition') AS b,
           json_extract_string(json, '$.idExpedition') AS c,
           TRY_CAST(json_extract_string(json, '$.dateAnnonce') AS TIMESTAMP) AS d
    FROM objects
)
SELECT l.json, l.ingested_at,
       CASE WHEN f.json IS NULL THEN 'unparseable'
            WHEN f.a IS NULL OR f.b IS NULL OR f.c IS NULL THEN 'missing_key'
            WHEN f.d IS NULL THEN 'bad_date' END AS reject_reason
FROM announcements l LEFT JOIN fields f ON f.json = l.json
