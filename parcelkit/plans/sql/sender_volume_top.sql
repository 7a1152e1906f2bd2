-- Top 100 sender accounts by labels created in the twelve months up to the reference date.
WITH counts AS (
    SELECT id_utilisateur, COUNT(*) AS labels
    FROM parcels
    WHERE date_creation > TIMESTAMP '2023-10-31 00:00:00'
      AND date_creation <= TIMESTAMP '2024-10-31 00:00:00'
    GROUP BY id_utilisateur
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY labels DESC, id_utilisateur) AS INTEGER) AS rank,
           id_utilisateur, labels
    FROM counts
)
SELECT rank, id_utilisateur, labels FROM ranked WHERE rank <= 100
