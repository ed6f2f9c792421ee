-- Mean sales by item, event and price, and their falling fit: the least, over all earlier starts, of the largest
-- mean of a run of prices from that start to this price or a later one.
WITH price_totals AS (
    SELECT item_id, event_name_1, sell_price, count(*) AS n, sum(sales) AS total
    FROM (SELECT DISTINCT * FROM daily_sales) WHERE sales IS NOT NULL AND isfinite(sell_price)
    GROUP BY ALL
), running AS (
    SELECT *, {'item': item_id, 'event': event_name_1}::TEXT || (event_name_1 IS NULL) AS curve,
           sum(n) OVER so_far AS n_so_far, sum(total) OVER so_far AS total_so_far
    FROM price_totals WINDOW so_far AS (PARTITION BY item_id, event_name_1 ORDER BY sell_price)
), price_runs AS (
    SELECT last.*, max((last.total_so_far - first.total_so_far + first.total) / (last.n_so_far - first.n_so_far + first.n))
               OVER (PARTITION BY last.curve, first.sell_price ORDER BY last.sell_price DESC) AS best_run
    FROM running AS first JOIN running AS last ON first.curve = last.curve AND first.sell_price <= last.sell_price
)
SELECT item_id, event_name_1, sell_price, n, total / n AS mean_sales, min(best_run) AS fitted_sales
FROM price_runs GROUP BY ALL
