-- The nearest segment centre of every lead.
SELECT id, segmento, centre AS nearest, distance
FROM segment_distances
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, centre) = 1
