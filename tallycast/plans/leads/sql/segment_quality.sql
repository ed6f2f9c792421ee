-- Inertia and the Calinski-Harabasz and Davies-Bouldin indices of the given segments.
WITH scatter AS (
    SELECT segmento, count(*) AS size, sum(distance ^ 2) AS squares, avg(distance) AS radius
    FROM segment_distances WHERE segmento = centre GROUP BY segmento
), centres AS (
    SELECT *, sum(n * media) OVER (PARTITION BY variable) / sum(n) OVER (PARTITION BY variable) AS overall
    FROM segment_profile WHERE variable <> 'compra'
), gaps AS (
    SELECT a.segmento AS one, b.segmento AS other, sqrt(sum((a.media - b.media) ^ 2)) AS gap
    FROM centres AS a JOIN centres AS b ON a.variable = b.variable AND a.segmento <> b.segmento GROUP BY ALL
), worst AS (
    SELECT max(if(gap = 0, 0, (a.radius + b.radius) / gap)) AS overlap
    FROM gaps JOIN scatter AS a ON a.segmento = one JOIN scatter AS b ON b.segmento = other GROUP BY one
)
SELECT coalesce(sum(size), 0)::BIGINT AS n, count(*)::INT AS k, coalesce(sum(squares), 0) AS inertia,
    if(count(*) > 1 AND sum(squares) > 0,
        (SELECT sum(n * (media - overall) ^ 2) FROM centres) / (count(*) - 1) / (sum(squares) / (sum(size) - count(*))),
        NULL) AS calinski,
    (SELECT avg(overlap) FROM worst) AS davies
FROM scatter
