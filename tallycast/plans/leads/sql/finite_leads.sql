-- The leads with NaN and infinity as null.
SELECT * REPLACE (
    if(isfinite(tiempo_en_site_total), tiempo_en_site_total, NULL) AS tiempo_en_site_total,
    if(isfinite(paginas_vistas_visita), paginas_vistas_visita, NULL) AS paginas_vistas_visita,
    if(isfinite(score_actividad), score_actividad, NULL) AS score_actividad,
    if(isfinite(score_perfil), score_perfil, NULL) AS score_perfil
)
FROM leads
