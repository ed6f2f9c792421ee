-- The scorecard terms with NaN and infinity as null. Constants belong to the field with the empty name.
SELECT * REPLACE (
    if(kind = 'const', '', nullif(field_name, '')) AS field_name,
    if(isfinite(lo), lo, NULL) AS lo,
    if(isfinite(hi), hi, NULL) AS hi
)
FROM model_terms
WHERE isfinite(weight)
