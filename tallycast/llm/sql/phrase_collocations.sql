-- Each language's 2,000 strongest phrases of two to five words that occur 100 times, from counts of all phrases.
WITH text_pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
piece_words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM text_pieces),
phrase_counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM piece_words, range(1, 6) AS sizes(size)
    )
    GROUP BY lang, words HAVING count(*) >= 100
),
word_totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM piece_words GROUP BY lang),
inner_phrases AS (
    SELECT lang, words[i:j] AS words, f AS longer_f
    FROM phrase_counts, range(1, 6) AS starts(i), range(1, 6) AS ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
),
weakest_cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM phrase_counts) AS whole
    JOIN phrase_counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN phrase_counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    JOIN word_totals ON word_totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM weakest_cuts AS own
WHERE NOT EXISTS (
    SELECT 1 FROM inner_phrases AS part WHERE part.lang = own.lang AND part.words = own.words AND longer_f >= a
)
QUALIFY rank <= 2000
