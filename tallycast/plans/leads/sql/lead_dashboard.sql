-- The leads cleaned for display, with score, segment and tier.
SELECT * EXCLUDE (bought)
FROM (SELECT id, variable, shown FROM lead_texts) PIVOT (first(shown) FOR variable IN (
    origen, fuente, no_enviar_email, no_llamar, ult_actividad, ambito, ocupacion, conociste_google,
    conociste_revista, conociste_facebook, conociste_referencias, descarga_lm
)) AS texts
JOIN lead_numbers USING (id)
JOIN lead_tiers USING (id)
