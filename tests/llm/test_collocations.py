import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import frequent_phrases as mining
from tallycast.llm.collocations import mine_collocations, score_phrases
from tallycast.llm.frequent_phrases import mine_frequent_phrases
from tallycast.operators.bounded import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import collect_sorted_tuples

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FRAGMENTS = [
    *"a b C d É é 東京 x y".split(" "),
    "new York City",
    "b b b",
    "o p q r s t",
    *".,;:!?\n\x0b\x0c\r\t",
]


def make_corpus() -> list[tuple[str | None, str | None]]:
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(FRAGMENTS[:11] * 8 + FRAGMENTS, k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    rows = [
        (rng.choice(["en", "en", "de", None, "und", ""]), text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    return (
        rows
        + [rows[0]] * 60
        + [("long", "la " * 400_000 + "the very last words " * 9), ("none", None)]
    )


def reference_ngram_counts(
    rows: list[tuple], min_count: int, max_words: int = 5
) -> dict[tuple, int]:
    counts = Counter()
    for group, text in rows:
        group = "und" if group is None else group
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER_CASE)
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts[group, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (group, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(
    counts: dict[tuple, int], subsumption_percent: int, top_k: int
) -> list[tuple]:
    subsumed = {
        (group, words[start:end])
        for (group, words), count in counts.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= subsumption_percent * counts[group, words[start:end]]
    }
    scored = []
    for (group, words), count in counts.items():
        if len(words) > 1 and (group, words) not in subsumed:
            splits = [
                (i, counts[group, words[:i]], counts[group, words[i:]])
                for i in range(1, len(words))
            ]
            min_score_split = min(
                (1000 * count * counts[group, ()] // (split[1] * split[2]), *split)
                for split in splits
            )
            scored.append(
                (
                    group,
                    " ".join(words),
                    len(words),
                    count,
                    counts[group, ()],
                    *min_score_split,
                )
            )
    ranks, ranked = Counter(), []
    for row in sorted(scored, key=lambda row: (-row[5], -row[3], row[1].encode())):
        ranks[row[0]] += 1
        ranked.append((*row, ranks[row[0]]))
    return sorted(row for row in ranked if row[-1] <= top_k)


@pytest.fixture(scope="module")
def docs(spark):
    df = create_local_df(spark, make_corpus(), "lang string, text string").repartition(
        3
    )
    return add_conflicting_columns(df, ["group", "phrase", "shard", "rank"])


@pytest.fixture(scope="module")
def counts():
    return reference_ngram_counts(make_corpus(), 8)


def assert_counts_match(result: mining.FrequentPhrases, counts: dict) -> None:
    expected = sorted(
        (group, " ".join(words), len(words), n) for (group, words), n in counts.items()
    )
    assert collect_sorted_tuples(result.table) == expected


def test_small_sample_needs_more_passes_but_counts_stay_exact(docs, counts):
    result = mine_frequent_phrases(
        docs, 8, 5, group_col="lang", sample_share=0.02, look_ahead=1
    )
    assert_counts_match(result, counts)
    assert len(result.failures) == 5 and result.failures[-1] == 0


def test_sample_covering_all_frequent_phrases_needs_one_pass(docs, counts):
    result = mine_frequent_phrases(docs, 8, 5, group_col="lang", sample_share=1)
    assert_counts_match(result, counts)
    assert result.failures == [0]


def test_counts_stay_exact_when_candidate_filter_is_saturated(
    docs, counts, monkeypatch
):
    monkeypatch.setattr(mining, "MAX_SET_BYTES", 64)
    assert_counts_match(
        mine_frequent_phrases(
            docs, 8, 5, group_col="lang", sample_share=0, look_ahead=2
        ),
        counts,
    )


def test_counts_stay_exact_with_multi_stage_shuffle(docs, counts, monkeypatch):
    monkeypatch.setattr(mining, "_MIN_SHARDS", 20)
    monkeypatch.setattr(mining, "_MAX_FAN_OUT", 3)
    assert mining._Route.to_fill(8).steps == 3
    assert_counts_match(
        mine_frequent_phrases(
            docs.repartition(7), 8, 5, group_col="lang", sample_share=0
        ),
        counts,
    )


@pytest.mark.parametrize(
    ("tasks", "steps"),
    [(1, 1), (63, 1), (256, 1), (257, 2), (65_536, 2), (4_000_000, 3)],
)
def test_shard_fan_out_is_bounded_for_any_corpus_size(tasks, steps):
    route = mining._Route.to_fill(tasks)
    assert (
        route.steps == steps
        and route.fan_out <= 256
        and tasks <= route.tasks <= 1.13 * tasks
    )


def test_intermediate_counts_do_not_overflow_32_bits():
    counts = pa.table(
        {"group": [0], "phrase": [b"the"], "on_border": [False], "count": [2**31 - 1]}
    )
    shard = pa.Table.from_batches(
        [mining._pack_by_shard(counts, pa.array([b"en"]), np.zeros(1, np.int64))] * 3
    )
    result = mining._filter_frequent_phrases(
        pa.concat_tables([shard, mining._reshard_counts(shard, 16, 1)]), 1
    )
    assert result["occurrences"].to_pylist() == [6 * (2**31 - 1)]


def test_collocations_match_brute_force_reference(docs, counts):
    actual_df = mine_collocations(docs, group_col="lang", min_count=8, top=60)
    expected = reference_collocations(counts, 100, 60)
    assert collect_sorted_tuples(actual_df) == expected
    assert len({(row[0], row[5]) for row in expected}) < len(
        expected
    ), "no scores are tied"


def test_lower_subsumption_threshold_prunes_more_subphrases(spark, counts):
    rows = [
        (group, " ".join(words), len(words), n) for (group, words), n in counts.items()
    ]
    counts_df = create_local_df(
        spark, rows, "group string, phrase string, n_words int, occurrences bigint"
    )
    assert collect_sorted_tuples(score_phrases(counts_df, 60)) == [
        row[:-1] for row in reference_collocations(counts, 60, len(rows))
    ]


def test_scores_stay_exact_when_products_exceed_64_bits(spark):
    total = 3 * 10**16
    left_count = 3 * 10**15
    right_count = 10**15 + 1
    joint_count = 10**15
    rows = [
        ("en", "", 0, total),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
        ("en", "a b", 2, joint_count),
    ]
    counts_df = create_local_df(
        spark, rows, "group string, phrase string, n_words int, occurrences bigint"
    )
    assert (
        score_phrases(counts_df).first().score
        == 1000 * joint_count * total // (left_count * right_count)
        == 9999
    )


def test_empty_input_has_no_collocations(docs):
    assert mine_collocations(docs.limit(0)).isEmpty()
