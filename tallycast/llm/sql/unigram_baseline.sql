-- Each document's log10 probability under the word counts of the training documents plus 0.1. A space ends a text.
WITH text_tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN held_out_tenth USING (doc_id)
),
token_counts AS (SELECT token, count(*) AS c FROM text_tokens WHERE NOT held_out GROUP BY token),
token_totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM token_counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       fsum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM text_tokens LEFT JOIN token_counts USING (token), token_totals
GROUP BY doc_id, held_out, n
