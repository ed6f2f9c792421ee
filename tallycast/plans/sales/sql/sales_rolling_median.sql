-- The median of the 2 to 7 rows of sales before each day.
SELECT date, store_id, item_id,
    if(list_count(units[:2]) = 2, list_median(units[:2]), NULL) AS sales_median_2,
    if(list_count(units[:3]) = 3, list_median(units[:3]), NULL) AS sales_median_3,
    if(list_count(units[:4]) = 4, list_median(units[:4]), NULL) AS sales_median_4,
    if(list_count(units[:5]) = 5, list_median(units[:5]), NULL) AS sales_median_5,
    if(list_count(units[:6]) = 6, list_median(units[:6]), NULL) AS sales_median_6,
    if(list_count(units[:7]) = 7, list_median(units[:7]), NULL) AS sales_median_7
FROM days_with_history
WHERE source = 'history'
