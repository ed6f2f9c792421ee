-- The history, the corrected history and the forecast input, each cleaned with its own usual prices.
WITH days AS (
    SELECT 'history' AS source, * FROM sales_days
    UNION ALL
    SELECT 'corrected', * EXCLUDE (restatement_id, was_reported) FROM merged_history
    UNION ALL
    SELECT DISTINCT 'input', * REPLACE (if(isfinite(sell_price), sell_price, NULL) AS sell_price) FROM forecast_input
), usual AS (
    SELECT source, item_id, sell_price AS usual_price
    FROM days WHERE sell_price IS NOT NULL GROUP BY source, item_id, sell_price
    QUALIFY row_number() OVER (PARTITION BY source, item_id ORDER BY count(*) DESC, sell_price) = 1
)
SELECT source, date, store_id, item_id, coalesce(event_name_1, 'No_event') AS event_name_1, month, wday, weekday,
    coalesce(sell_price, usual_price) AS sell_price, sales
FROM days LEFT JOIN usual USING (source, item_id)
