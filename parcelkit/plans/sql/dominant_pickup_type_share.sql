-- Share of delivered parcels by dominant (smallest) pickup-point type, last two years from midnight.
WITH parcels AS (
    SELECT numero_colis, MIN(type_point_retrait) AS type_point_retrait
    FROM parcel_facts
    WHERE evenement = 'ColisLivre'
      AND type_point_retrait IN ('REL', 'APM')
      AND date_premier_evenement >= TIMESTAMP '2022-10-31 00:00:00'
    GROUP BY numero_colis
),
counts AS (SELECT type_point_retrait, COUNT(*) AS n FROM parcels GROUP BY type_point_retrait),
total AS (SELECT SUM(n) AS total FROM counts)
SELECT type_point_retrait,
       CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS pourcentage
FROM counts, total
