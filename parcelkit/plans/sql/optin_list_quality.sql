-- Missing, malformed, padded and repeated e-mails of the opt-in list, per source.
SELECT source,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE email IS NULL) AS no_email,
       COUNT(*) FILTER (WHERE email IS NOT NULL
                        AND NOT regexp_full_match(trim(email, ' '), '[^@\s]+@[^@\s]+\.[^@\s]+')) AS invalid,
       COUNT(*) FILTER (WHERE email <> trim(email, ' ')) AS padded,
       COUNT(DISTINCT upper(trim(email, ' '))) AS contacts,
       COUNT(*) - COUNT(*) FILTER (WHERE email IS NULL) - COUNT(DISTINCT upper(trim(email, ' '))) AS repeats
FROM optin
GROUP BY source
