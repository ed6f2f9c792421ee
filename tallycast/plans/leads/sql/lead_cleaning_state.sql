-- The fill value and frequent levels of every lead column.
SELECT variable, count(*) - count(raw) AS n_missing, min(fill) AS fill_text, NULL::DOUBLE AS fill_number,
    coalesce(list(DISTINCT filled ORDER BY filled) FILTER (NOT rare AND filled IS NOT NULL), []) AS kept_levels,
    count(*) FILTER (rare) AS n_rare
FROM lead_texts
GROUP BY variable
UNION ALL
SELECT variable, count(*) - count(x), NULL, if(variable = 'visitas_total', trunc(median(x)), median(x)), NULL, NULL
FROM contactable_leads UNPIVOT INCLUDE NULLS (x FOR variable IN (
    visitas_total, tiempo_en_site_total, paginas_vistas_visita, score_actividad, score_perfil
))
GROUP BY variable
