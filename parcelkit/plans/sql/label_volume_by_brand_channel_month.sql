-- Labels and distinct senders per brand, billing channel and month since 2023-01-01.
SELECT marque, code_client,
       CAST(year(date_creation) AS INTEGER) AS annee,
       CAST(month(date_creation) AS INTEGER) AS mois,
       COUNT(*) AS labels,
       COUNT(DISTINCT id_utilisateur) AS senders
FROM parcels
WHERE date_creation >= TIMESTAMP '2023-01-01 00:00:00'
GROUP BY ALL
