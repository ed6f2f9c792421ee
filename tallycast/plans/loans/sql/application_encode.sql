-- The applications, encoded with the levels and bounds of the loan book.
WITH forms AS (
    SELECT DISTINCT application_id,
        coalesce(if(finalidad IN ('educational', 'reneweable_energy', 'wedding'), 'others', finalidad), 'nan') AS purpose,
        coalesce(num_cuotas, 'nan') AS term,
        if(isfinite(principal), principal, 0) AS amount,
        if(isfinite(ingresos), ingresos, 0) AS income
    FROM loan_applications
)
SELECT application_id,
    if(purpose IN (SELECT coalesce(finalidad, 'nan') FROM loan_clean), ['finalidad_' || purpose], [])
        || if(term IN (SELECT coalesce(num_cuotas, 'nan') FROM loan_clean), ['num_cuotas_' || term], []) AS hot_levels,
    (amount - (SELECT min(principal) FROM loan_clean))
        / (SELECT coalesce(nullif(max(principal) - min(principal), 0), 1) FROM loan_clean) AS principal_mms,
    (income - (SELECT min(ingresos) FROM loan_clean))
        / (SELECT coalesce(nullif(max(ingresos) - min(ingresos), 0), 1) FROM loan_clean) AS ingresos_mms
FROM forms
