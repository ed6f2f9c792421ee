-- Forecasts from the stored rules. Every complete day starts a chain with its one-day-ahead forecast. A chain that
-- starts on a series' first day in one of the latest blocks of eight dates goes on through that block.
WITH RECURSIVE dated AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY date DESC) - 1 AS age
    FROM days_with_history WHERE source <> 'corrected'
), days AS (
    SELECT *, age // 8 AS blocks_back, 8 - age % 8 AS step,
        row_number() OVER (PARTITION BY source, store_id, item_id, age // 8 ORDER BY date) AS place
    FROM dated JOIN series_rules USING (store_id, item_id)
), chains AS (
    SELECT source, store_id, item_id, blocks_back, place AS start, place - 1 AS done, units AS latest
    FROM days WHERE complete
    UNION ALL
    SELECT source, store_id, item_id, blocks_back, start, place, list_prepend(
        greatest(trunc(list_dot_product(weights,
            [1, (event_name_1 <> 'No_event')::DOUBLE]
            || [(wday = n)::DOUBLE FOR n IN range(1, 8)]
            || prices
            || [(list_distinct(latest[:n]) = [0])::DOUBLE FOR n IN [3, 7, 15]]
            || latest::DOUBLE[]
            || flatten([[list_min(latest[:n]), list_avg(latest[:n]), list_max(latest[:n])] FOR n IN range(2, 16)])
        )), 0)::BIGINT, latest[:14])
    FROM chains JOIN days USING (source, store_id, item_id, blocks_back)
    WHERE place = done + 1 AND (place = start OR (start = 1 AND blocks_back < 5))
)
SELECT source, date, store_id, item_id, sales, blocks_back, step::INT AS step, latest[1] AS prediction,
    place = start AS from_actuals, start = 1 AS from_block_start
FROM chains JOIN days USING (source, store_id, item_id, blocks_back)
WHERE place = done AND done >= start
