-- Every cleaned loan's three predictions and expected loss, from the stored scorecards.
WITH fields AS (
    SELECT id_cliente, id_prestamo, field_name, label, NULL::DOUBLE AS amount
    FROM loan_clean UNPIVOT INCLUDE NULLS (label FOR field_name IN (
        ingresos_verificados, vivienda, finalidad, num_cuotas, antiguedad_empleo, rating
    ))
    UNION ALL
    SELECT id_cliente, id_prestamo, field_name, NULL, amount
    FROM loan_clean UNPIVOT (amount FOR field_name IN (
        ingresos, dti, num_lineas_credito, porc_uso_revolving, principal, tipo_interes, imp_cuota, num_derogatorios
    ))
    UNION ALL
    SELECT id_cliente, id_prestamo, '', NULL, NULL FROM loan_clean
), parts AS (
    SELECT id_cliente, id_prestamo, model_name, term_id, weight * CASE kind
        WHEN 'const' THEN 1
        WHEN 'equals' THEN (label = category)::DOUBLE
        WHEN 'missing' THEN (label IS NULL AND amount IS NULL)::DOUBLE
        WHEN 'above' THEN (amount > lo)::DOUBLE
        WHEN 'scaled' THEN (amount - lo) / if(hi = lo, 1, hi - lo)
    END AS part
    FROM fields LEFT JOIN usable_terms USING (field_name)
)
SELECT id_cliente, id_prestamo, principal,
    1 / (1 + exp(-coalesce(sum(part ORDER BY term_id) FILTER (model_name = 'pd'), 0))) AS pd,
    coalesce(sum(part ORDER BY term_id) FILTER (model_name = 'ead'), 0) AS ead,
    coalesce(sum(part ORDER BY term_id) FILTER (model_name = 'lgd'), 0) AS lgd,
    round_even(pd * principal * ead * lgd * 100, 0) / 100 AS expected_loss
FROM parts JOIN loan_clean USING (id_cliente, id_prestamo)
GROUP BY id_cliente, id_prestamo, principal
