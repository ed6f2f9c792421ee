-- The buyers reached by contacting leads in score order.
SELECT id, row_number() OVER w AS place, (sum(bought) OVER w)::BIGINT AS buyers,
    place / count(*) OVER () AS contacted,
    buyers / nullif(sum(bought) OVER (), 0) AS gain,
    gain / contacted AS lift
FROM lead_outcomes
WINDOW w AS (ORDER BY scoring DESC, id)
