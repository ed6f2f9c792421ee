-- The population standard deviation of the 7 and 14 rows of sales before each day.
SELECT date, store_id, item_id,
    if(list_count(units[:7]) = 7, list_stddev_pop(units[:7]), NULL) AS sales_std_7,
    if(list_count(units[:14]) = 14, list_stddev_pop(units[:14]), NULL) AS sales_std_14
FROM days_with_history
WHERE source = 'history'
