-- Applications, amounts, expected loss and commission per UTC hour.
SELECT to_timestamp(floor(epoch(submitted_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_applications, count(*) FILTER (is_valid) AS n_valid,
    coalesce(sum(principal) FILTER (is_valid), 0) AS principal,
    coalesce(sum(kpi_el), 0)::BIGINT AS kpi_el, coalesce(sum(commission), 0)::BIGINT AS commission
FROM quoted_applications
GROUP BY 1
