-- Each series' 80 most informative variables, and the holiday flag.
SELECT *, (row_number() OVER (PARTITION BY store_id, item_id ORDER BY importance_mi DESC, variable) - 1)::INT AS ranking_mi
FROM sales_mutual_information
QUALIFY ranking_mi < 80 OR variable = 'festive'
