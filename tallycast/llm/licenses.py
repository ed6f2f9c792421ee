"""Recognising licence notices by their sentences (German, Manabe and Inoue, 2010), in SQL functions alone.

A text is cut into sentences, each is normalised and replaced by the identifier of the known licence sentence that
it holds, and the sequence of identifiers is matched against ordered rules. All of it is one projection: there is
no shuffle and no Python on the executors, and a text without a cue word costs only the search for one.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    LicenseRule,
    LicenseRuleSet,
)
from tallycast.llm.texts import quoted_col

UNKNOWN_SENTENCE = "_"
MAX_GAP = 2

# A stop before white space, unless it closes a common abbreviation; or a line with only comment signs on it.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|inc|ltd|no)\.)\s|\n[ \t\r#*/;>-]*+\n"
# All punctuation but the point within a version number.
_PUNCTUATION_REPLACEMENTS = (
    (r"(?<!\d)\.|\.(?!\d)", " "),
    ("[^a-z0-9.]+", " "),
    (r"\A | \z", ""),
)
# The opening of a notice, which belongs to the licence that follows it.
_PREAMBLE = "COPYRIGHT? ALL-RIGHTS?"


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    book: LicenseRuleSet = COMMON_LICENSES,
) -> DataFrame:
    """Per row: its id, the governing ``license`` and its ``category``, all ``licenses``, and ``sentence_ids``.

    Licences have SPDX names where they exist, and are listed once each in their order in the text. The most
    restrictive governs, and of equally restrictive ones the first. Up to two unknown sentences may stand between
    those of a rule. A mere mention of a licence is no notice, and "All rights reserved" right before a grant is
    part of that grant. A grant of several licences gives each, whether it says "and" or "or", and one
    of a licence that no rule names gives ``LicenseRef-Unknown``. A text that is null or has no notice gets nulls and
    empty lists. Repeated rows are scanned each time, other columns are ignored, and an empty table gives no rows.
    """
    lowered = docs.select(
        quoted_col(id_col).alias("id"), F.lower(quoted_col(text_col)).alias("text")
    )
    text = F.col("text")
    unknown = F.lit(f"{UNKNOWN_SENTENCE} ")
    sentences = F.transform(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: F.when(
            _contains_keyword(sentence, book), _split_clauses(sentence, book)
        ).otherwise(F.array(F.lit(None))),
    )
    identified = F.transform(
        F.flatten(sentences),
        lambda clause: F.coalesce(_match_sentence_ids(clause, book), unknown),
    )
    sequence = F.when(
        _contains_keyword(text, book), F.array_join(identified, "")
    ).otherwise("")
    sequences = lowered.select("id", sequence.alias("sequence"))

    matched = reduce(_apply_rule, book.rules, F.col("sequence"))
    notices = sequences.select(
        "*",
        F.array_distinct(F.regexp_extract_all(matched, F.lit("<(.*?)>"))).alias(
            "notices"
        ),
    )
    by_strictness = [
        F.filter("notices", lambda notice: notice.startswith(f"{category} "))
        for category in CATEGORIES
    ]
    governing = F.get(F.concat(*by_strictness), 0)
    return notices.select(
        F.col("id").alias(id_col),
        F.substring_index(governing, " ", -1).alias("license"),
        F.substring_index(governing, " ", 1).alias("category"),
        F.transform("notices", lambda notice: F.substring_index(notice, " ", -1)).alias(
            "licenses"
        ),
        F.regexp_extract_all("sequence", F.lit(r"[A-Za-z]\S*"), 0).alias(
            "sentence_ids"
        ),
    )


def _contains_keyword(text: Column, book: LicenseRuleSet) -> Column:
    return reduce(operator.or_, (text.contains(cue) for cue in book.cues))


def _split_clauses(sentence: Column, book: LicenseRuleSet) -> Column:
    steps = [
        ("licenc", "licens"),
        ("©", " copyright "),
        *book.signs,
        *_PUNCTUATION_REPLACEMENTS,
        *book.rewrites,
    ]
    return F.split(
        reduce(lambda text, step: F.regexp_replace(text, *step), steps, sentence), ";"
    )


def _match_sentence_ids(sentence: Column, book: LicenseRuleSet) -> Column:
    """The identifiers in a sentence, each followed by a space; null if none. Lines without a stop can hold several."""
    found = []
    for name, pattern in book.sentences.items():
        whole = rf"\b(?:{pattern})\b"
        identifier = F.lit(name)
        if re.compile(pattern).groups:
            version = F.regexp_replace(
                F.regexp_extract(sentence, whole, 1), r"^\d$", "$0.0"
            )
            identifier = F.concat_ws(":", identifier, F.nullif(version, F.lit("")))
        place = F.regexp_instr(sentence, F.lit(whole))
        found.append(
            F.when(
                sentence.rlike(whole),
                F.struct(place.alias("place"), identifier.alias("name")),
            )
        )
    names = F.sort_array(F.array_compact(F.array(*found))).getField("name")
    joined = F.aggregate(
        names,
        F.lit(None).cast("string"),
        lambda ids, name: F.concat_ws("", ids, name, F.lit(" ")),
    )
    return F.when(sentence.isNotNull(), joined)


def _apply_rule(sequence: Column, rule: LicenseRule) -> Column:
    """Replace each run of identifiers that fits the rule by ``<category licence>``."""
    gap = f"(?:{UNKNOWN_SENTENCE} ){{0,{MAX_GAP}}}"
    opening, *rest = rule.sequence.split()
    steps = [_step(step, "") for step in (*_PREAMBLE.split(), opening)] + [
        _step(step, gap) for step in rest
    ]
    return F.regexp_replace(
        sequence,
        r"(?<!\S)" + "".join(steps),
        f"<{rule.category} {rule.license.format('$1')}> ",
    )


def _step(step: str, gap: str) -> str:
    pattern = gap + step.removesuffix("?").replace(":*", r":(\S+)") + " "
    return f"(?:{pattern})?" if step.endswith("?") else pattern
