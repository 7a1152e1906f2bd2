-- Senders per year, month and label band (each label matched to itself).
WITH pairs AS (
    SELECT l.email_expediteur,
           CAST(year(e.date_creation) AS INTEGER) AS annee,
           CAST(month(e.date_creation) AS INTEGER) AS mois
    FROM parcels l
    JOIN web_users u ON l.email_expediteur = u.email
    JOIN parcels e ON e.id_utilisateur = u.id AND e.numero_colis = l.numero_colis
    WHERE l.marque IN ('X1', 'X2')
      AND l.code_client IN ('CANAL_WEB', 'PARTENAIRE_Y')
      AND u.est_pro = FALSE
      AND e.date_creation >= TIMESTAMP '2023-01-01 00:00:00'
),
segments AS (
    SELECT annee, mois, email_expediteur,
           CASE WHEN COUNT(*) = 1 THEN '1 étiquette'
                WHEN COUNT(*) = 2 THEN '2 étiquettes'
                WHEN COUNT(*) = 3 THEN '3 étiquettes'
                WHEN COUNT(*) BETWEEN 4 AND 8 THEN '4 à 8 étiquettes'
                WHEN COUNT(*) > 8 THEN '9+ étiquettes' END AS segment_etiquettes
    FROM pairs GROUP BY annee, mois, email_expediteur
)
SELECT annee, mois, segment_etiquettes, COUNT(*) AS senders
FROM segments GROUP BY ALL
