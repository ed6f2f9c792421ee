-- The loans with NaN and infinity as null.
SELECT * REPLACE (
    if(isfinite(ingresos), ingresos, NULL) AS ingresos,
    if(isfinite(dti), dti, NULL) AS dti,
    if(isfinite(num_lineas_credito), num_lineas_credito, NULL) AS num_lineas_credito,
    if(isfinite(porc_uso_revolving), porc_uso_revolving, NULL) AS porc_uso_revolving,
    if(isfinite(principal), principal, NULL) AS principal,
    if(isfinite(tipo_interes), tipo_interes, NULL) AS tipo_interes,
    if(isfinite(imp_cuota), imp_cuota, NULL) AS imp_cuota,
    if(isfinite(num_derogatorios), num_derogatorios, NULL) AS num_derogatorios,
    if(isfinite(imp_amortizado), imp_amortizado, NULL) AS imp_amortizado,
    if(isfinite(imp_recuperado), imp_recuperado, NULL) AS imp_recuperado,
    if(isfinite(num_meses_desde_ult_retraso), num_meses_desde_ult_retraso, NULL) AS num_meses_desde_ult_retraso,
    if(isfinite(porc_tarjetas_75p), porc_tarjetas_75p, NULL) AS porc_tarjetas_75p,
    if(isfinite(num_hipotecas), num_hipotecas, NULL) AS num_hipotecas,
    if(isfinite(num_cancelaciones_12meses), num_cancelaciones_12meses, NULL) AS num_cancelaciones_12meses
)
FROM loans
