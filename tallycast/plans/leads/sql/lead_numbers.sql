-- The numbers of the contactable leads, filled with their medians and clamped.
SELECT * REPLACE (
    if(visitas_total IS NULL, NULL, least(greatest(visitas_total, 0), 50)) AS visitas_total,
    if(paginas_vistas_visita IS NULL, NULL, least(greatest(paginas_vistas_visita, 0), 20)) AS paginas_vistas_visita
)
FROM (
    SELECT id,
        coalesce(visitas_total, trunc(median(visitas_total::DOUBLE) OVER ())::BIGINT) AS visitas_total,
        coalesce(tiempo_en_site_total, median(tiempo_en_site_total) OVER ()) AS tiempo_en_site_total,
        coalesce(paginas_vistas_visita, median(paginas_vistas_visita) OVER ()) AS paginas_vistas_visita,
        coalesce(score_actividad, median(score_actividad) OVER ()) AS score_actividad,
        coalesce(score_perfil, median(score_perfil) OVER ()) AS score_perfil,
        compra
    FROM contactable_leads
)
