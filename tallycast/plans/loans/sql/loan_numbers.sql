-- One row per loan row and double column.
SELECT id_cliente, id_prestamo, variable, value
FROM finite_loans UNPIVOT INCLUDE NULLS (value FOR variable IN (
    ingresos, dti, num_lineas_credito, porc_uso_revolving, principal, tipo_interes, imp_cuota, num_derogatorios,
    imp_amortizado, imp_recuperado, num_meses_desde_ult_retraso, porc_tarjetas_75p, num_hipotecas,
    num_cancelaciones_12meses
))
