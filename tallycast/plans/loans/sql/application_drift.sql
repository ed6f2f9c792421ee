-- The population stability index of each day's valid applications against the cleaned loans, per form field.
WITH both_sides AS (
    SELECT NULL::DATE AS day, principal, ingresos, finalidad, num_cuotas FROM loan_clean
    UNION ALL
    SELECT submitted_at::DATE, principal, ingresos, finalidad, num_cuotas
    FROM (SELECT DISTINCT * FROM loan_applications)
    WHERE application_id IN (SELECT application_id FROM quoted_applications WHERE is_valid)
), deciles AS (
    SELECT [principals[k * (len(principals) - 1) // 10 + 1] FOR k IN range(1, 10)] AS of_principal,
           [incomes[k * (len(incomes) - 1) // 10 + 1] FOR k IN range(1, 10)] AS of_income
    FROM (SELECT list_sort(list(principal)) AS principals, list_sort(list(ingresos)) AS incomes FROM loan_clean)
), binned AS (
    SELECT day, unnest(['principal', 'ingresos', 'finalidad', 'num_cuotas']) AS variable,
           unnest([len([cut FOR cut IN of_principal IF cut < principal])::TEXT,
                   len([cut FOR cut IN of_income IF cut < ingresos])::TEXT, finalidad, num_cuotas]) AS bin
    FROM both_sides, deciles
), days AS (
    SELECT day, count(*) AS n FROM both_sides WHERE day IS NOT NULL GROUP BY day
), shares AS (
    SELECT days.day, variable, n,
           greatest(count(binned.day) / n, 1e-4) AS a,
           greatest(count(*) FILTER (binned.day IS NULL) / (SELECT count(*) FROM loan_clean), 1e-4) AS b
    FROM days JOIN binned ON binned.day = days.day OR binned.day IS NULL
    GROUP BY days.day, variable, n, bin
)
SELECT day, variable, n, fsum((a - b) * ln(a / b)) AS psi
FROM shares WHERE EXISTS (FROM loan_clean)
GROUP BY day, variable, n
