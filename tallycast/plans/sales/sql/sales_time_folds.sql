-- The five expanding folds of every series with more than 40 feature rows.
SELECT store_id, item_id, fold::INT AS fold, len(dates) - 40 + 8 * fold AS n_train,
    dates[1] AS train_start, dates[n_train] AS train_end, dates[n_train + 1] AS test_start, dates[n_train + 8] AS test_end
FROM (
    SELECT store_id, item_id, list(date ORDER BY date) AS dates, unnest(range(5)) AS fold
    FROM sales_features GROUP BY store_id, item_id HAVING count(*) > 40
)
