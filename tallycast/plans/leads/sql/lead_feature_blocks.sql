-- Every lead that has a label, encoded variables or a segment, with all three and the names of those that it lacks.
WITH label_block AS (SELECT DISTINCT id, compra, true AS has_label FROM leads),
segment_block AS (SELECT DISTINCT id, segmento, true AS has_segment FROM lead_segments),
encoded_blocks AS (
    SELECT id, true AS is_encoded,
           coalesce(list(variable ORDER BY variable) FILTER (
               value = 1 AND regexp_matches(variable, '^(origen|fuente|ult_actividad|ambito|ocupacion|descarga_lm)_')
           ), []) AS hot_levels,
           max(value) FILTER (variable = 'visitas_total_mms') AS visitas_total_mms,
           max(value) FILTER (variable = 'tiempo_en_site_total_mms') AS tiempo_en_site_total_mms,
           max(value) FILTER (variable = 'paginas_vistas_visita_mms') AS paginas_vistas_visita_mms,
           max(value) FILTER (variable = 'score_actividad_mms') AS score_actividad_mms,
           max(value) FILTER (variable = 'score_perfil_mms') AS score_perfil_mms
    FROM lead_datamart GROUP BY id
)
SELECT id, compra, hot_levels, COLUMNS('_mms$'), segmento,
       list_concat(if(has_label, [], ['label']), if(is_encoded, [], ['levels', 'numbers']),
                   if(has_segment, [], ['segment'])) AS missing_blocks
FROM label_block FULL JOIN encoded_blocks USING (id) FULL JOIN segment_block USING (id)
