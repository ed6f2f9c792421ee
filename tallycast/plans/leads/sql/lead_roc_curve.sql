-- True and false positives at every distinct score.
SELECT row_number() OVER w AS point_no, scoring AS threshold,
    (sum(sum(bought)) OVER w)::BIGINT AS true_positives,
    (sum(sum(1 - bought)) OVER w)::BIGINT AS false_positives,
    true_positives / nullif(sum(sum(bought)) OVER (), 0) AS tpr,
    false_positives / nullif(sum(sum(1 - bought)) OVER (), 0) AS fpr
FROM lead_outcomes
GROUP BY scoring
WINDOW w AS (ORDER BY scoring DESC)
