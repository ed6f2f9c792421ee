-- The loans within the income cap, with gaps filled and rare categories merged.
SELECT id_cliente, id_prestamo, ingresos_verificados,
    if(vivienda IN ('ANY', 'NONE', 'OTHER'), 'MORTGAGE', vivienda) AS vivienda,
    if(finalidad IN ('educational', 'reneweable_energy', 'wedding'), 'others', finalidad) AS finalidad,
    num_cuotas, coalesce(antiguedad_empleo, 'unknown') AS antiguedad_empleo, rating,
    coalesce(COLUMNS([
        'ingresos', 'dti', 'num_lineas_credito', 'porc_uso_revolving', 'principal', 'tipo_interes', 'imp_cuota',
        'num_derogatorios'
    ]), 0),
    estado, coalesce(COLUMNS(['imp_amortizado', 'imp_recuperado']), 0)
FROM distinct_loans
WHERE coalesce(client_max_income, 0) <= 300000
