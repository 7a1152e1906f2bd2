-- Distinct account flags per normalised e-mail of active members with a first parcel by the reference date.
SELECT DISTINCT COALESCE(origine = 'WEB', FALSE) AS compte_cree_sur_site,
       upper(trim(email, ' ')) AS email,
       estabonneoptinmr
FROM accounts
WHERE membreactif AND datepremiercolis <= TIMESTAMP '2024-10-31 00:00:00'
