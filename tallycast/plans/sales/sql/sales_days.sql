-- The history without copies, and with NaN and infinity as null.
SELECT DISTINCT * REPLACE (if(isfinite(sell_price), sell_price, NULL) AS sell_price) FROM daily_sales
