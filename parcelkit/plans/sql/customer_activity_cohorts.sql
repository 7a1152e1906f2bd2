-- Customers first active by the reference date, with account flags and recruitment cohorts.
WITH flags AS (
    SELECT DISTINCT COALESCE(origine = 'WEB', FALSE) AS compte_cree_sur_site,
           upper(trim(email, ' ')) AS email, estabonneoptinmr
    FROM accounts
    WHERE membreactif AND datepremiercolis <= TIMESTAMP '2024-10-31 00:00:00'
)
SELECT r.email, r.client, r.expediteur, r.destinataire, r.premiere_activite, r.retour,
       COALESCE(f.compte_cree_sur_site, FALSE) AS compte_cree_sur_site,
       COALESCE(f.estabonneoptinmr, FALSE) AS estabonneoptinmr,
       year(r.premiere_activite) = 2023 AS activ_an_1,
       r.premiere_activite > TIMESTAMP '2023-10-31 00:00:00' AS activ_12,
       r.premiere_activite > TIMESTAMP '2022-10-31 00:00:00'
           AND r.premiere_activite <= TIMESTAMP '2023-10-31 00:00:00' AS activ_24,
       r.premiere_activite > TIMESTAMP '2021-10-31 00:00:00'
           AND r.premiere_activite <= TIMESTAMP '2022-10-31 00:00:00' AS activ_36
FROM recruits r
LEFT JOIN flags f ON f.email = r.email
WHERE r.premiere_activite <= TIMESTAMP '2024-10-31 00:00:00'
