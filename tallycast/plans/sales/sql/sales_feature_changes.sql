-- The feature rows that the corrections add, remove or change.
WITH states AS (
    SELECT source, date, store_id, item_id, struct_pack(event_name_1, month, wday, weekday, sales, units, prices) AS state
    FROM days_with_history WHERE complete AND sales IS NOT NULL
)
SELECT date, store_id, item_id,
    CASE WHEN earlier.source IS NULL THEN 'added' WHEN later.source IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
    later.state.sales AS sales, later.state.units[1] AS sales_lag_1, list_avg(later.state.units) AS sales_mean_15,
    later.state.prices[1] AS sell_price_lag_1
FROM (SELECT * FROM states WHERE source = 'history') AS earlier
FULL JOIN (SELECT * FROM states WHERE source = 'corrected') AS later USING (date, store_id, item_id)
WHERE earlier.state IS DISTINCT FROM later.state
