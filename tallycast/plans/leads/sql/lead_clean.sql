-- The contactable leads with gaps filled, rare values grouped and outliers clamped.
SELECT *
FROM (SELECT id, variable, cleaned FROM lead_texts) PIVOT (first(cleaned) FOR variable IN (
    origen, fuente, no_enviar_email, no_llamar, ult_actividad, ambito, ocupacion, conociste_google,
    conociste_revista, conociste_facebook, conociste_referencias, descarga_lm
)) AS texts
JOIN lead_numbers USING (id)
