-- The hundred most promising leads of each segment.
SELECT segmento, row_number() OVER (PARTITION BY segmento ORDER BY scoring DESC, id)::INT AS place,
    id, scoring, lead_category
FROM lead_tiers
WHERE segmento IS NOT NULL
QUALIFY place <= 100
