-- The encoded loans with their targets.
WITH ranked AS (
    SELECT * REPLACE (
            least(greatest(dti, 0), 100) AS dti, least(greatest(porc_uso_revolving, 0), 100) AS porc_uso_revolving
        ),
        coalesce(list_position([
            'unknown', '< 1 year', '1 year', '2 years', '3 years', '4 years', '5 years', '6 years', '7 years',
            '8 years', '9 years', '10+ years'
        ], antiguedad_empleo) - 1, 12) AS antiguedad_empleo_oe,
        coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], rating) - 1, 12) AS rating_oe
    FROM loan_clean
), scaled AS (
    SELECT id_cliente, id_prestamo, variable,
        coalesce((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS share
    FROM ranked UNPIVOT (x FOR variable IN (
        antiguedad_empleo_oe, rating_oe, ingresos, dti, num_lineas_credito, porc_uso_revolving, principal,
        tipo_interes, imp_cuota
    ))
    WINDOW w AS (PARTITION BY variable)
), wide AS (
    SELECT * FROM scaled PIVOT (first(share) AS mms FOR variable IN (
        antiguedad_empleo_oe, rating_oe, ingresos, dti, num_lineas_credito, porc_uso_revolving, principal,
        tipo_interes, imp_cuota
    ))
)
SELECT id_cliente, id_prestamo,
    [
        'ingresos_verificados_' || coalesce(ingresos_verificados, 'nan'), 'vivienda_' || coalesce(vivienda, 'nan'),
        'finalidad_' || coalesce(finalidad, 'nan'), 'num_cuotas_' || coalesce(num_cuotas, 'nan')
    ] AS hot_levels,
    antiguedad_empleo_oe, rating_oe, (num_derogatorios > 0)::INT AS num_derogatorios_bin,
    COLUMNS('_mms$'), target_pd, target_ead, target_lgd
FROM ranked JOIN wide USING (id_cliente, id_prestamo) JOIN loan_targets USING (id_cliente, id_prestamo)
