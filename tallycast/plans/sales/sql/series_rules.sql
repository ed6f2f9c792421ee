-- Each series' summed weights in the order: const, festive, wday 1-7, price lags 1-7, stock-outs 3, 7 and 15,
-- sales lags 1-15, then minimum, mean and maximum for each length 2-15.
SELECT store_id, item_id, [
    coalesce(list_sum([term.weight FOR term IN terms IF term.feature = name AND isfinite(term.weight)]), 0)
    FOR name IN ['const', 'festive']
        || ['wday_' || n FOR n IN range(1, 8)]
        || ['sell_price_lag_' || n FOR n IN range(1, 8)]
        || ['stock_out_' || n || '_lag_1' FOR n IN [3, 7, 15]]
        || ['sales_lag_' || n FOR n IN range(1, 16)]
        || flatten([['sales_min_' || n, 'sales_mean_' || n, 'sales_max_' || n] FOR n IN range(2, 16)])
] AS weights
FROM (SELECT store_id, item_id, list(struct_pack(feature, weight)) AS terms FROM series_terms GROUP BY ALL)
