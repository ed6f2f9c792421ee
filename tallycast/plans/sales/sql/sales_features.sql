-- The demand features of every day with sales and a complete history.
SELECT date, store_id, item_id, store_id || '_' || item_id AS productf, event_name_1, month, wday, weekday, sales,
    (event_name_1 <> 'No_event')::INT AS festive,
    prices[1] AS sell_price_lag_1, prices[2] AS sell_price_lag_2, prices[3] AS sell_price_lag_3,
    prices[4] AS sell_price_lag_4, prices[5] AS sell_price_lag_5, prices[6] AS sell_price_lag_6,
    prices[7] AS sell_price_lag_7,
    (list_distinct(units[:3]) = [0])::INT AS stock_out_3_lag_1,
    (list_distinct(units[:7]) = [0])::INT AS stock_out_7_lag_1,
    (list_distinct(units[:15]) = [0])::INT AS stock_out_15_lag_1,
    units[1] AS sales_lag_1, units[2] AS sales_lag_2, units[3] AS sales_lag_3, units[4] AS sales_lag_4,
    units[5] AS sales_lag_5, units[6] AS sales_lag_6, units[7] AS sales_lag_7, units[8] AS sales_lag_8,
    units[9] AS sales_lag_9, units[10] AS sales_lag_10, units[11] AS sales_lag_11, units[12] AS sales_lag_12,
    units[13] AS sales_lag_13, units[14] AS sales_lag_14, units[15] AS sales_lag_15,
    list_min(units[:2]) AS sales_min_2, list_min(units[:3]) AS sales_min_3, list_min(units[:4]) AS sales_min_4,
    list_min(units[:5]) AS sales_min_5, list_min(units[:6]) AS sales_min_6, list_min(units[:7]) AS sales_min_7,
    list_min(units[:8]) AS sales_min_8, list_min(units[:9]) AS sales_min_9, list_min(units[:10]) AS sales_min_10,
    list_min(units[:11]) AS sales_min_11, list_min(units[:12]) AS sales_min_12,
    list_min(units[:13]) AS sales_min_13, list_min(units[:14]) AS sales_min_14,
    list_min(units[:15]) AS sales_min_15,
    list_avg(units[:2]) AS sales_mean_2, list_avg(units[:3]) AS sales_mean_3, list_avg(units[:4]) AS sales_mean_4,
    list_avg(units[:5]) AS sales_mean_5, list_avg(units[:6]) AS sales_mean_6, list_avg(units[:7]) AS sales_mean_7,
    list_avg(units[:8]) AS sales_mean_8, list_avg(units[:9]) AS sales_mean_9, list_avg(units[:10]) AS sales_mean_10,
    list_avg(units[:11]) AS sales_mean_11, list_avg(units[:12]) AS sales_mean_12,
    list_avg(units[:13]) AS sales_mean_13, list_avg(units[:14]) AS sales_mean_14,
    list_avg(units[:15]) AS sales_mean_15,
    list_max(units[:2]) AS sales_max_2, list_max(units[:3]) AS sales_max_3, list_max(units[:4]) AS sales_max_4,
    list_max(units[:5]) AS sales_max_5, list_max(units[:6]) AS sales_max_6, list_max(units[:7]) AS sales_max_7,
    list_max(units[:8]) AS sales_max_8, list_max(units[:9]) AS sales_max_9, list_max(units[:10]) AS sales_max_10,
    list_max(units[:11]) AS sales_max_11, list_max(units[:12]) AS sales_max_12,
    list_max(units[:13]) AS sales_max_13, list_max(units[:14]) AS sales_max_14,
    list_max(units[:15]) AS sales_max_15
FROM days_with_history
WHERE source = 'history' AND complete AND sales IS NOT NULL
