-- One row per cleaned lead and encoded variable.
WITH labels AS (
    SELECT id, variable AS field, cleaned FROM lead_texts
    WHERE variable IN ('origen', 'fuente', 'ult_actividad', 'ambito', 'ocupacion', 'descarga_lm')
)
SELECT id, 'compra' AS variable, (compra = 1)::DOUBLE AS value FROM lead_numbers
UNION ALL
SELECT id, field || '_' || level, (cleaned IS NOT DISTINCT FROM level)::DOUBLE
FROM labels JOIN (SELECT DISTINCT field, cleaned AS level FROM labels WHERE cleaned IS NOT NULL) USING (field)
UNION ALL
SELECT id, field || '_mms', coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0)
FROM lead_numbers UNPIVOT INCLUDE NULLS (x FOR field IN (
    visitas_total, tiempo_en_site_total, paginas_vistas_visita, score_actividad, score_perfil
))
WINDOW w AS (PARTITION BY field)
