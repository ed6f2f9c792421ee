-- Every series with its span and gaps.
SELECT store_id, item_id, store_id || '_' || item_id AS productf, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS n_days, last_date - first_date + 1 - n_days AS missing_days,
    count(*) - n_days AS repeated_rows, count(DISTINCT date) FILTER (sales IS NULL) AS null_sales_days
FROM daily_sales
GROUP BY store_id, item_id
