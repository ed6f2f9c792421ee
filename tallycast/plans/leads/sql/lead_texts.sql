-- One row per contactable lead and text column: raw, filled, cleaned for models, and cleaned for display.
WITH raw AS (
    SELECT id, variable, raw
    FROM contactable_leads UNPIVOT INCLUDE NULLS (raw FOR variable IN (
        origen, fuente, no_enviar_email, no_llamar, ult_actividad, ambito, ocupacion, conociste_google,
        conociste_revista, conociste_facebook, conociste_referencias, descarga_lm
    ))
), modes AS (
    SELECT variable, raw AS commonest FROM raw WHERE raw IS NOT NULL GROUP BY variable, raw
    QUALIFY row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, raw) = 1
), filled AS (
    SELECT id, variable, raw,
        if(variable IN ('ocupacion', 'ambito'), commonest, 'DESCONOCIDO') AS fill,
        coalesce(raw, fill) AS filled,
        if(variable IN ('ocupacion', 'ambito', 'fuente', 'ult_actividad'), coalesce(raw, fill), raw) AS partly
    FROM raw LEFT JOIN modes USING (variable)
), flagged AS (
    SELECT *,
        50 * count(*) OVER (PARTITION BY variable, filled) < count(filled) OVER (PARTITION BY variable) AS rare,
        50 * count(*) OVER (PARTITION BY variable, partly) < count(partly) OVER (PARTITION BY variable) AS rare_shown
    FROM filled
)
SELECT id, variable, raw, fill, filled, rare,
    if(rare, 'OTROS', filled) AS cleaned,
    if(rare_shown AND partly IS NOT NULL, 'OTROS', partly) AS shown
FROM flagged
