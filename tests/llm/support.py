"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.bounded import create_local_df

SYLLABLES = {
    "en": "th the ing er and tion wh ly ed sh".split(),
    "de": "sch ein ung keit ü ge ver ach ß zu".split(),
    "ru": "ст но ова пре ий жи да ко мы ть".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!",
    "x",
    "two words",
    "ÉCOLE Ünï\u00a0cödé 東京 🙂",
    "nul\x00byte",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    conflicting_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a multi-partition DataFrame of texts with IDs from 0, plus extra columns to test name collisions."""
    df = create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)
    return add_conflicting_columns(df, conflicting_cols)


def add_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", *(f"'in the way' AS `{name}`" for name in names))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
