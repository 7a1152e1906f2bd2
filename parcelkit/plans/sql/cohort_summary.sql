-- Customers per recruitment cohort of the customer e-mail base, all four cohorts listed.
WITH flags AS (
    SELECT DISTINCT COALESCE(origine = 'WEB', FALSE) AS compte_cree_sur_site,
           upper(trim(email, ' ')) AS email, estabonneoptinmr
    FROM accounts
    WHERE membreactif AND datepremiercolis <= TIMESTAMP '2024-10-31 00:00:00'
),
base AS (
    SELECT r.email, COALESCE(f.estabonneoptinmr, FALSE) AS optin,
           year(r.premiere_activite) = 2023 AS activ_an_1,
           r.premiere_activite > TIMESTAMP '2023-10-31 00:00:00' AS activ_12,
           r.premiere_activite > TIMESTAMP '2022-10-31 00:00:00'
               AND r.premiere_activite <= TIMESTAMP '2023-10-31 00:00:00' AS activ_24,
           r.premiere_activite > TIMESTAMP '2021-10-31 00:00:00'
               AND r.premiere_activite <= TIMESTAMP '2022-10-31 00:00:00' AS activ_36
    FROM recruits r LEFT JOIN flags f ON f.email = r.email
    WHERE r.premiere_activite <= TIMESTAMP '2024-10-31 00:00:00'
),
members AS (
    SELECT 'activ_an_1' AS cohort, email, optin FROM base WHERE activ_an_1
    UNION ALL SELECT 'activ_12', email, optin FROM base WHERE activ_12
    UNION ALL SELECT 'activ_24', email, optin FROM base WHERE activ_24
    UNION ALL SELECT 'activ_36', email, optin FROM base WHERE activ_36
),
names AS (SELECT * FROM (VALUES ('activ_an_1'), ('activ_12'), ('activ_24'), ('activ_36')) v(cohort))
SELECT n.cohort,
       CAST(COUNT(m.cohort) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT m.email) AS BIGINT) AS emails,
       CAST(COUNT(DISTINCT CASE WHEN m.optin THEN m.email END) AS BIGINT) AS optin_emails
FROM names n LEFT JOIN members m ON m.cohort = n.cohort
GROUP BY n.cohort
