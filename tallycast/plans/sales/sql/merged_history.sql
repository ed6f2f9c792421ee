-- Every day's latest version, and whether the history had the day.
SELECT * EXCLUDE (received_at) REPLACE (if(isfinite(sell_price), sell_price, NULL) AS sell_price),
    bool_or(restatement_id IS NULL) OVER (PARTITION BY date, store_id, item_id) AS was_reported
FROM (SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM sales_restatements)
QUALIFY row_number() OVER (
    PARTITION BY date, store_id, item_id ORDER BY received_at DESC NULLS LAST, restatement_id DESC
) = 1
