"""Collocation mining: find phrases that occur far more often than their parts would co-occur by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.frequent_phrases import mine_frequent_phrases
from tallycast.llm.joins import skew_aware_join
from tallycast.operators.ordering import add_row_numbers
from tallycast.operators.relational import aggregate_by
from tallycast.sources.storage import materialize

SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    text_col: str = "text",
    group_col: str | None = None,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_at_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per group, with the columns of ``score_phrases`` and a 1-based ``rank``.

    Ties are broken by descending occurrences, then by the phrase's byte order. Null text is treated as empty and a
    null group as ``und``. Duplicate rows are each counted, other columns are ignored, and empty input returns no rows.
    """
    phrase_counts = mine_frequent_phrases(
        docs, min_count, max_words, text_col, group_col
    ).table
    scored = materialize(score_phrases(phrase_counts, absorbed_at_percent))
    sort_order = [F.desc("score"), F.desc("occurrences"), F.col("phrase")]
    return add_row_numbers(scored, sort_order, "rank", by=["group"]).where(
        f"rank <= {top}"
    )


def score_phrases(
    phrase_counts: DataFrame, absorbed_at_percent: int = 100
) -> DataFrame:
    """Score the phrases of two or more words in a materialized table from ``mine_frequent_phrases``.

    A phrase's ``score`` is its minimum lift over all split points, computed exactly as
    ``1000 * occurrences * group_words / (left_count * right_count)`` and rounded down. ``cut`` is the number of words
    before the lowest-scoring split; ties go to the earliest. A phrase is dropped if a longer phrase containing it
    accounts for at least ``absorbed_at_percent`` percent of its occurrences.
    """
    # Part k is the k-word prefix, part -k the k-word suffix, and part 0 the empty phrase. All of them are frequent too.
    part_indices = phrase_counts.where("n_words > 1").selectExpr(
        "*", "explode(sequence(1 - n_words, n_words - 1)) AS k"
    )
    parts = part_indices.selectExpr("*", "substring_index(phrase, ' ', k) AS part")
    part_counts = phrase_counts.selectExpr(
        "group", "phrase AS part", "occurrences AS part_count"
    )
    phrases = aggregate_by(
        skew_aware_join(parts, part_counts, ["group", "part"], "part_count"),
        ["group", "phrase", "n_words", "occurrences"],
        parts="map_from_entries(collect_list(struct(k, part_count)))",
    )
    phrases = materialize(phrases)

    # A phrase is never more frequent than its parts, so checking one-word extensions finds every subsumed phrase.
    longest_parts = phrases.selectExpr(
        "*", "explode(array(1 - n_words, n_words - 1)) AS k"
    )
    subsumed = longest_parts.where(
        f"100 * occurrences >= {absorbed_at_percent} * parts[k]"
    )
    subsumed = subsumed.selectExpr("group", "substring_index(phrase, ' ', k) AS phrase")

    left_count = "parts[cut]"
    right_count = "parts[cut - n_words]"
    lift_expr = f"({_cast_to_decimal('occurrences')} * parts[0] * {SCORE_SCALE}) DIV ({_cast_to_decimal(left_count)} * {right_count})"
    split_expr = f"struct({lift_expr} AS score, cut, {left_count} AS left_count, {right_count} AS right_count)"
    min_split_expr = f"array_min(transform(sequence(1, n_words - 1), cut -> {split_expr})) AS weakest"
    return (
        phrases.join(subsumed, ["group", "phrase"], "left_anti")
        .selectExpr(
            "group",
            "phrase",
            "n_words",
            "occurrences",
            "parts[0] AS group_words",
            min_split_expr,
        )
        .selectExpr("* EXCEPT (weakest)", "weakest.*")
    )


def _cast_to_decimal(count: str) -> str:
    return f"CAST({count} AS decimal(38, 0))"
