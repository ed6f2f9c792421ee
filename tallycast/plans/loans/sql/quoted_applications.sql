-- Each application once, with whether it is valid and the figures of its quote.
WITH forms AS (
    SELECT DISTINCT *,
        coalesce(
            principal BETWEEN 500 AND 50000 AND ingresos BETWEEN 20000 AND 300000
            AND num_cuotas IN ('36 months', '60 months')
            AND finalidad IN (
                'debt_consolidation', 'credit_card', 'home_improvement', 'other', 'major_purchase', 'medical',
                'small_business', 'car', 'vacation'
            ), false) AS is_valid
    FROM loan_applications
), borrowers AS (
    SELECT *, 'Verified' AS ingresos_verificados, 'MORTGAGE' AS vivienda, '10+ years' AS antiguedad_empleo,
        'B' AS rating, 28e0 AS dti, 3e0 AS num_lineas_credito, 50e0 AS porc_uso_revolving, 7.26e0 AS tipo_interes,
        500e0 AS imp_cuota, 0e0 AS num_derogatorios
    FROM forms WHERE is_valid
), fields AS (
    SELECT application_id, field_name, label, NULL::DOUBLE AS amount
    FROM borrowers UNPIVOT (label FOR field_name IN (
        ingresos_verificados, vivienda, finalidad, num_cuotas, antiguedad_empleo, rating
    ))
    UNION ALL
    SELECT application_id, field_name, NULL, amount
    FROM borrowers UNPIVOT (amount FOR field_name IN (
        ingresos, dti, num_lineas_credito, porc_uso_revolving, principal, tipo_interes, imp_cuota, num_derogatorios
    ))
    UNION ALL
    SELECT application_id, '', NULL, NULL FROM borrowers
), parts AS (
    SELECT application_id, model_name, weight * CASE kind
        WHEN 'const' THEN 1
        WHEN 'equals' THEN (label = category)::DOUBLE
        WHEN 'above' THEN (amount > lo)::DOUBLE
        WHEN 'scaled' THEN (amount - lo) / if(hi = lo, 1, hi - lo)
    END AS part
    FROM fields LEFT JOIN usable_terms USING (field_name)
), risks AS (
    SELECT application_id,
        1 / (1 + exp(-coalesce(sum(part) FILTER (model_name = 'pd'), 0))) AS pd,
        coalesce(sum(part) FILTER (model_name = 'ead'), 0) AS ead,
        coalesce(sum(part) FILTER (model_name = 'lgd'), 0) AS lgd
    FROM parts GROUP BY application_id
)
SELECT application_id, submitted_at, principal, is_valid,
    trunc(100 * pd)::BIGINT AS kpi_pd, trunc(100 * ead)::BIGINT AS kpi_ead, trunc(100 * lgd)::BIGINT AS kpi_lgd,
    trunc(principal * pd * ead * lgd)::BIGINT AS kpi_el, 3 * kpi_el AS commission
FROM forms LEFT JOIN risks USING (application_id)
