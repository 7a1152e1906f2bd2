-- Master shipments without any handover event, whatever its date.
WITH docs AS (
    SELECT json, ingested_at FROM announcements
    WHERE json_valid(json) AND json_type(json) = 'OBJECT'
),
fields AS (
    SELECT json, ingested_at,
           json_extract_string(json, '$.codeMarque') AS marquetech,
           json_extract_string(json, '$.numeroExpedition') AS numeroexpedition,
           json_extract_string(json, '$.idExpedition') AS idfast,
           json_extract_string(json, '$.codeEnseigne') AS codeenseigne,
           json_extract_string(json, '$.lirem') AS lirem,
           TRY_CAST(json_extract_string(json, '$.dateAnnonce') AS TIMESTAMP) AS dateannonce,
           json_extract_string(json, '$.expediteur.email') AS email_expediteur,
           json_extract_string(json, '$.expediteur.telephone1') AS expediteur_telephone1,
           json_extract_string(json, '$.expediteur.telephone2') AS expediteur_telephone2,
           json_extract_string(json, '$.expediteur.adresse.codePostal') AS code_postal_expediteur,
           json_extract_string(json, '$.expediteur.adresse.pays') AS pays_expediteur,
           json_extract_string(json, '$.destinataire.email') AS email_destinataire,
           json_extract_string(json, '$.destinataire.telephone1') AS destinataire_telephone1,
           json_extract_string(json, '$.destinataire.telephone2') AS destinataire_telephone2,
           json_extract_string(json, '$.destinataire.adresse.codePostal') AS code_postal_destinataire,
           json_extract_string(json, '$.livraison.mode') AS modelivraisoncode,
           json_extract_string(json, '$.livraison.pays') AS pays_livraison
    FROM docs
),
valid AS (
    SELECT * FROM fields
    WHERE marquetech IS NOT NULL AND numeroexpedition IS NOT NULL AND idfast IS NOT NULL
      AND dateannonce IS NOT NULL
      AND CAST(dateannonce AS DATE) > DATE '2020-10-31'
      AND CAST(dateannonce AS DATE) <= DATE '2024-10-31'
),
phones AS (
    SELECT *,
           replace(replace(trim(expediteur_telephone1, ' '), ' ', ''), '.', '') AS s1,
           replace(replace(trim(expediteur_telephone2, ' '), ' ', ''), '.', '') AS s2,
           replace(replace(trim(destinataire_telephone1, ' '), ' ', ''), '.', '') AS r1,
           replace(replace(trim(destinataire_telephone2, ' '), ' ', ''), '.', '') AS r2
    FROM valid
),
suffixes AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(s1, 5), '[+-]?[0-9]+') THEN TRY_CAST(substr(s1, 5) AS HUGEINT) END AS s1n,
           CASE WHEN regexp_full_match(substr(s2, 5), '[+-]?[0-9]+') THEN TRY_CAST(substr(s2, 5) AS HUGEINT) END AS s2n,
           CASE WHEN regexp_full_match(substr(r1, 5), '[+-]?[0-9]+') THEN TRY_CAST(substr(r1, 5) AS HUGEINT) END AS r1n,
           CASE WHEN regexp_full_match(substr(r2, 5), '[+-]?[0-9]+') THEN TRY_CAST(substr(r2, 5) AS HUGEINT) END AS r2n
    FROM phones
),
rows AS (
    SELECT marquetech, numeroexpedition, idfast, codeenseigne,
           marquetech || codeenseigne AS clientoriginetech,
           code_postal_expediteur, pays_expediteur, email_expediteur,
           s1 AS expediteur_telephone1, s2 AS expediteur_telephone2,
           CASE WHEN s1 IS NULL AND s2 IS NULL THEN NULL
                WHEN s1 IS NULL THEN CASE WHEN length(s2) > 4 THEN s2 END
                WHEN s2 IS NULL THEN CASE WHEN length(s1) > 4 THEN s1 END
                WHEN s1n + s2n <> 0 THEN s1 END AS expediteur_telephone,
           code_postal_destinataire,
           upper(trim(email_destinataire, ' ')) AS email_destinataire,
           r1 AS destinataire_telephone1, r2 AS destinataire_telephone2,
           CASE WHEN r1 IS NULL AND r2 IS NULL THEN NULL
                WHEN r1 IS NULL THEN CASE WHEN length(r2) > 4 THEN r2 END
                WHEN r2 IS NULL THEN CASE WHEN length(r1) > 4 THEN r1 END
                WHEN r1n + r2n <> 0 THEN r1 END AS destinataire_telephone,
           modelivraisoncode, pays_livraison,
           strftime(dateannonce, '%Y%m%d') AS date_dpc_fk,
           dateannonce,
           COALESCE(lirem, 'N/A') AS point_remise
    FROM suffixes
),
master AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY idfast
            ORDER BY dateannonce DESC, marquetech, numeroexpedition, codeenseigne, clientoriginetech,
                     code_postal_expediteur, pays_expediteur, email_expediteur,
                     expediteur_telephone1, expediteur_telephone2, expediteur_telephone,
                     code_postal_destinataire, email_destinataire,
                     destinataire_telephone1, destinataire_telephone2, destinataire_telephone,
                     modelivraisoncode, pays_livraison, date_dpc_fk, point_remise) AS rn
        FROM rows) WHERE rn = 1
),
pec AS (
    SELECT json_extract_string(json, '$.expedition.idExpedition') AS id,
           TRY_CAST(json_extract_string(json, '$.date') AS TIMESTAMP) AS d
    FROM shipment_events
    WHERE json_valid(json) AND json_type(json) = 'OBJECT'
      AND json_extract_string(json, '$.code') = 'PEC'
),
first_pec AS (
    SELECT id AS id_expedition, MIN(d) AS date_premier_pec
    FROM pec WHERE id IS NOT NULL AND d IS NOT NULL GROUP BY id
    HAVING MIN(d) > TIMESTAMP '2020-10-31 00:00:00' AND MIN(d) <= TIMESTAMP '2024-10-31 00:00:00'
),
handled AS (
    SELECT m.*, f.id_expedition, f.date_premier_pec
    FROM master m JOIN first_pec f ON f.id_expedition = m.idfast
)
SELECT idfast, marquetech, codeenseigne, dateannonce FROM master m
WHERE NOT EXISTS (SELECT 1 FROM pec p WHERE p.id = m.idfast)
