-- Opt-in rows and distinct keys kept, opted out, or without e-mail.
WITH keys AS (
    SELECT DISTINCT upper(trim(email_optout, ' ')) AS k FROM optout WHERE email_optout IS NOT NULL
),
marked AS (
    SELECT CASE WHEN email IS NULL THEN 'no_email'
                WHEN upper(trim(email, ' ')) IN (SELECT k FROM keys) THEN 'opted_out'
                ELSE 'kept' END AS status,
           upper(trim(email, ' ')) AS k
    FROM optin
),
names AS (SELECT * FROM (VALUES ('kept'), ('opted_out'), ('no_email')) v(status))
SELECT n.status,
       CAST(COUNT(m.status) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT CASE WHEN m.status <> 'no_email' THEN m.k END) AS BIGINT) AS keys
FROM names n LEFT JOIN marked m ON m.status = n.status
GROUP BY n.status
