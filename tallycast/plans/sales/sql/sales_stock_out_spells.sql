-- Every run of at least three rows without a sale.
SELECT store_id, item_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
    bool_or(is_last) AS is_open
FROM sales_runs
WHERE sales = 0
GROUP BY store_id, item_id, run
HAVING count(*) >= 3
