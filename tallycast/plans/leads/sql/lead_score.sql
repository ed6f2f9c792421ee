-- Every contactable lead's probability of buying, from the stored scorecard.
WITH fields AS (
    SELECT id, field_name, label, NULL::DOUBLE AS amount
    FROM contactable_leads UNPIVOT INCLUDE NULLS (label FOR field_name IN (
        origen, fuente, ult_actividad, ambito, ocupacion, descarga_lm
    ))
    UNION ALL
    SELECT id, field_name, NULL, if(field_name = 'visitas_total' AND x IS NOT NULL, least(greatest(x, 0), 50), x)
    FROM contactable_leads UNPIVOT INCLUDE NULLS (x FOR field_name IN (
        visitas_total, tiempo_en_site_total, score_actividad, score_perfil
    ))
    UNION ALL
    SELECT id, '', NULL, NULL FROM contactable_leads
)
SELECT id, 1 / (1 + exp(-coalesce(sum(weight * CASE kind
    WHEN 'const' THEN 1
    WHEN 'equals' THEN (label = category)::DOUBLE
    WHEN 'missing' THEN (label IS NULL AND amount IS NULL)::DOUBLE
    WHEN 'above' THEN (amount > lo)::DOUBLE
    WHEN 'scaled' THEN (amount - lo) / if(hi = lo, 1, hi - lo)
END ORDER BY term_id), 0))) AS scoring
FROM fields LEFT JOIN (SELECT * FROM usable_terms WHERE model_name = 'lead') USING (field_name)
GROUP BY id
