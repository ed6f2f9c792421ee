"""Additive scorecards stored as a table of terms.

Each term contributes ``weight`` times a value determined by its ``kind`` and by x, the column named by ``field_name``:

- ``const``: 1
- ``missing``: 1 if x is null
- ``equals``: 1 if the string x equals ``category``
- ``above``: 1 if the numeric x exceeds ``lo``
- ``scaled``: ``(x - lo) / (hi - lo)`` for numeric x, dividing by 1 if the range is zero

All other terms contribute nothing, as do terms with a null operand or a field that is not a predictor.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallycast.functions.numeric import min_max_scale
from tallycast.functions.sql import (
    alias_expressions,
    array,
    literal,
    map_lookup,
    is_in,
    quoted,
    total,
)
from tallycast.operators.ordering import add_running_totals
from tallycast.operators.relational import broadcast_or_salted_join, aggregate_by
from tallycast.sources.storage import materialize

MAX_INLINE_TERMS = 2_000

# SQL expressions to sum, keyed by (model, field); the field is None for constant terms.
ScoreExpressions = dict[tuple[str, str | None], list[str]]


class Scorecards:
    """Scores rows with the named models from a table of terms.

    Up to ``max_inline`` terms are inlined as one expression per model. Larger scorecards are aggregated into one
    lookup table per field, whose size depends on the model rather than the input. Supports batch and streaming input.
    """

    def __init__(
        self,
        terms_df: DataFrame,
        models: Sequence[str],
        predictors: Sequence[str],
        max_inline: int = MAX_INLINE_TERMS,
    ):
        self._models = models
        self._predictors = predictors
        self._terms = terms_df.where(
            f"{is_in('model_name', models)} AND weight IS NOT NULL "
            f"AND (kind = 'const' OR {is_in('field_name', predictors)})"
        )
        collected_terms = self._terms.take(max_inline + 1)
        self._inline = (
            sorted(collected_terms, key=lambda term: term.term_id)
            if len(collected_terms) <= max_inline
            else None
        )

    def with_sums(self, df: DataFrame) -> DataFrame:
        """Append one column per model, named after it, with the sum of its terms."""
        return self._combined(df, total)

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Append one array column per model, named after it, with each predictor's contribution and then the intercept."""
        return self._combined(df, array)

    def _combined(
        self, df: DataFrame, combine: Callable[[list[str]], str]
    ) -> DataFrame:
        dtypes = dict(df.dtypes)
        is_string = {name: dtypes[name] == "string" for name in self._predictors}
        if self._inline is not None:
            joined_df, term_exprs = df, _build_inline_expressions(
                self._inline, is_string
            )
        else:
            joined_df, term_exprs = _build_joined_expressions(
                df, self._terms, self._models, is_string
            )
        model_exprs = {
            model: combine(
                [total(term_exprs[model, field]) for field in [*is_string, None]]
            )
            for model in self._models
        }
        return joined_df.selectExpr(
            *map(quoted, dtypes), *alias_expressions(model_exprs)
        )


def _build_inline_expressions(
    terms: Sequence[Row], is_string: Mapping[str, bool]
) -> ScoreExpressions:
    term_exprs = defaultdict(list)
    category_weights = defaultdict(lambda: defaultdict(float))
    threshold_weights = defaultdict(lambda: defaultdict(float))
    for term in terms:
        weight = literal(term.weight)
        if term.kind == "const":
            term_exprs[term.model_name, None].append(weight)
            continue
        key = (term.model_name, term.field_name)
        x = quoted(term.field_name)
        is_categorical = is_string[term.field_name]
        if term.kind == "missing":
            term_exprs[key].append(f"IF({x} IS NULL, {weight}, 0D)")
        elif term.kind == "equals" and is_categorical and term.category is not None:
            category_weights[key][term.category] += term.weight
        elif term.kind == "above" and not is_categorical and term.lo is not None:
            threshold_weights[key][term.lo] += term.weight
        elif (
            term.kind == "scaled"
            and not is_categorical
            and None not in (term.lo, term.hi)
        ):
            term_exprs[key].append(
                f"coalesce({weight} * {min_max_scale(x, term.lo, term.hi)}, 0D)"
            )
    for (model, field), weights in category_weights.items():
        term_exprs[model, field].append(map_lookup(quoted(field), weights, "0D"))
    for (model, field), weights in threshold_weights.items():
        term_exprs[model, field].append(_step_function(quoted(field), weights))
    return term_exprs


def _step_function(x: str, weights: Mapping[float, float]) -> str:
    """Return SQL summing the weights of all thresholds below x. One branch per threshold would exceed JIT size limits."""
    thresholds = sorted(weights)
    cumulative_weights = list(
        accumulate((weights[threshold] for threshold in thresholds), initial=0.0)
    )
    return f"{literal(cumulative_weights)}[{_count_exceeded_thresholds(x, literal(thresholds))}]"


def _count_exceeded_thresholds(x: str, thresholds: str) -> str:
    return f"size(filter({thresholds}, threshold -> {x} > threshold))"


def _build_joined_expressions(
    df: DataFrame,
    terms_df: DataFrame,
    models: Sequence[str],
    is_string: Mapping[str, bool],
) -> tuple[DataFrame, ScoreExpressions]:
    """Aggregate the linear terms into a slope and offsets per field, and join lookup tables for the remaining terms."""
    range_expr = "IF(hi = lo, 1D, hi - lo)"
    coefficients_df = aggregate_by(
        terms_df.selectExpr("*", "IF(kind = 'const', NULL, field_name) AS field"),
        ["model_name", "field"],
        if_null="sum(IF(kind IN ('const', 'missing'), weight, 0D))",
        slope=f"coalesce(sum(IF(kind = 'scaled', weight / {range_expr}, NULL)), 0D)",
        shift=f"coalesce(sum(IF(kind = 'scaled', weight * lo / {range_expr}, NULL)), 0D)",
        categories="count_if(kind = 'equals')",
        steps="count_if(kind = 'above' AND lo IS NOT NULL)",
    )
    term_exprs = defaultdict(list)
    lookup_counts = defaultdict(int)
    for (
        model,
        field,
        if_null,
        slope,
        shift,
        num_categories,
        num_thresholds,
    ) in coefficients_df.collect():
        x = quoted(field) if field else "NULL"
        linear_expr = (
            "0D"
            if is_string.get(field, True)
            else f"{literal(slope)} * {x} - {literal(shift)}"
        )
        term_exprs[model, field].append(
            f"IF({x} IS NULL, {literal(if_null)}, {linear_expr})"
        )
        lookup_counts[field] += (
            num_categories if is_string.get(field) else num_thresholds
        )

    for field_idx, (field, is_categorical) in enumerate(is_string.items()):
        if not lookup_counts[field]:
            continue
        weights = {
            f"_{model}_{field_idx}": f"sum(IF(model_name = {literal(model)}, weight, 0D))"
            for model in models
        }
        field_terms_df = terms_df.where(f"field_name = {literal(field)}")
        if is_categorical:
            df = _join_category_weights(df, field, field_terms_df, weights)
        else:
            df = _join_threshold_weights(
                df, field, field_terms_df, weights, lookup_counts[field]
            )
        for model, column in zip(models, weights):
            term_exprs[model, field].append(f"coalesce({column}, 0D)")
    return df, term_exprs


def _join_category_weights(
    df: DataFrame, field: str, terms_df: DataFrame, weights: Mapping[str, str]
) -> DataFrame:
    category_terms_df = terms_df.where("kind = 'equals'").withColumnRenamed(
        "category", field
    )
    return broadcast_or_salted_join(
        df,
        materialize(aggregate_by(category_terms_df, [field], **weights)),
        field,
        "left",
    )


def _join_threshold_weights(
    df: DataFrame,
    field: str,
    terms_df: DataFrame,
    weights: Mapping[str, str],
    count: int,
) -> DataFrame:
    """Join cumulative threshold weights using a two-level index with pages of ``sqrt(count)`` sorted thresholds.
    Each value is matched to a page by the pages' lower bounds, then to the highest threshold it exceeds in that page.
    """
    thresholds_df = aggregate_by(
        terms_df.where("kind = 'above' AND lo IS NOT NULL"),
        ["lo"],
        weights=array(weights.values()),
    )
    weight_exprs = {column: f"weights[{i}]" for i, column in enumerate(weights)}
    cumulative_df = add_running_totals(
        thresholds_df, [F.asc("lo")], weight_exprs | {"place": "1"}
    )
    paged_df = cumulative_df.selectExpr(
        "*", f"int((place - 1) DIV {math.isqrt(count)}) + 1 AS _page"
    )
    pages_df = aggregate_by(
        paged_df,
        ["_page"],
        steps=f"sort_array(collect_list(struct(lo, {', '.join(weights)})))",
    )
    pages_df = materialize(
        pages_df.selectExpr(
            "_page", "steps.lo AS _thresholds", *(f"steps.{name}" for name in weights)
        )
    )
    lower_bounds = sorted(
        bound for (bound,) in pages_df.selectExpr("_thresholds[0]").collect()
    )

    x = quoted(field)
    joined_df = broadcast_or_salted_join(
        df.selectExpr(
            "*", f"{_count_exceeded_thresholds(x, literal(lower_bounds))} AS _page"
        ),
        pages_df,
        "_page",
        "left",
    )
    lookup_exprs = {
        name: f"get({name}, {_count_exceeded_thresholds(x, '_thresholds')} - 1)"
        for name in weights
    }
    return joined_df.selectExpr(
        *map(quoted, df.columns), *alias_expressions(lookup_exprs)
    )
