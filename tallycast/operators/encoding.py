"""Feature encoding for categorical and numeric columns: one-hot, ordinal, binary, min-max and target encoding."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Row

from tallycast.functions.numeric import min_max_scale, sigmoid
from tallycast.functions.sql import (
    alias_expressions,
    array,
    literal,
    map_lookup,
    identifier_list,
    is_in,
    quoted,
)
from tallycast.operators.bounded import collect_bounded
from tallycast.operators.cleaning import CleanerModel
from tallycast.operators.relational import with_columns, unpivot_variables, aggregate_by
from tallycast.operators.stages import Stage, declare_param

DEFAULT_MIN_SAMPLES_LEAF = 100
DEFAULT_SMOOTHING = 10.0
MAX_VARIABLES = 100_000


def column_names(variables: Iterable[str]) -> dict[str, str]:
    """Map each variable to a Spark-safe column name that ``get_variable_expressions`` can decode.

    Names are unchanged unless Spark would misread them: names that differ only in case get the suffixes
    ``#2``, ``#3`` and so on, and ``#``, ``$`` and ``%`` are percent-encoded.
    """
    name_counts = Counter()
    names = {}
    for variable in variables:
        name = re.sub("[#$%]", lambda match: f"%{ord(match[0]):X}", variable)
        name_counts[name.casefold()] += 1
        names[variable] = (
            name
            if name_counts[name.casefold()] == 1
            else f"{name}#{name_counts[name.casefold()]}"
        )
    return names


def get_variable_expressions(
    df: DataFrame, exclude: Sequence[str] = ()
) -> dict[str, str]:
    """Map each variable of a wide, encoded table to the SQL expression that reads it."""
    return {
        unquote(name.partition("#")[0]): quoted(name)
        for name in df.columns
        if name not in exclude
    }


def is_selected(
    variable: str, keep: Sequence[str], exclude: Sequence[str] = ()
) -> bool:
    """Return whether the variable matches ``keep`` but not ``exclude``. A trailing ``*`` matches by prefix."""

    def matches_any(patterns: Sequence[str]) -> bool:
        return any(
            variable == pattern
            or pattern.endswith("*")
            and variable.startswith(pattern[:-1])
            for pattern in patterns
        )

    return matches_any(keep) and not matches_any(exclude)


class EncoderSettings(Stage):
    """Params that assign columns to encodings."""

    oneHot = declare_param(
        "oneHot",
        "text columns that get one 0/1 variable per level, named <column>_<level>",
    )
    nullLevel = declare_param(
        "nullLevel", "the level that null counts as; without one, null sets no variable"
    )
    ordinal = declare_param(
        "ordinal", "text columns, each with its levels in order; gives <column>_oe"
    )
    unknownRank = declare_param(
        "unknownRank", "the rank of null and of any value outside the ordered levels"
    )
    binary = declare_param(
        "binary",
        "number columns, each with the threshold to exceed; gives <column>_bin",
    )
    scaled = declare_param(
        "scaled",
        "number columns or ordinal variables to min-max scale; gives <name>_mms",
    )
    minRows = declare_param("minRows", "how many rows a level needs to get a variable")
    defaults = {
        "oneHot": [],
        "nullLevel": None,
        "ordinal": {},
        "unknownRank": -1,
        "binary": {},
        "scaled": [],
        "minRows": 1,
    }

    def _ranks(self) -> dict[str, str]:
        unknown_rank = literal(self["unknownRank"])
        return {
            f"{name}_oe": map_lookup(
                quoted(name),
                {level: rank for rank, level in enumerate(levels)},
                unknown_rank,
            )
            for name, levels in self["ordinal"].items()
        }

    def _amounts(self) -> dict[str, str]:
        ranks = self._ranks()
        return {
            name: f"double({ranks.get(name, quoted(name))})" for name in self["scaled"]
        }

    def _labels(self) -> dict[str, str]:
        return {
            name: f"coalesce({quoted(name)}, {literal(self['nullLevel'])})"
            for name in self["oneHot"]
        }

    def _seen(self, dataset: DataFrame) -> DataFrame:
        """Return the row count ``n`` per one-hot column and level, and the min and max per scaled column."""
        stack_rows = [
            f"{literal(name)}, {expr}, double(NULL)"
            for name, expr in self._labels().items()
        ]
        stack_rows += [
            f"{literal(name)}, string(NULL), {expr}"
            for name, expr in self._amounts().items()
        ]
        stack_rows = stack_rows or ["'', string(NULL), double(NULL)"]
        unpivoted_df = dataset.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (name, level, amount)"
        )
        return aggregate_by(
            unpivoted_df,
            ["name", "level"],
            n="count(*)",
            low="min(amount)",
            high="max(amount)",
        )

    def _bounds(self, stats: Iterable[Row]) -> dict[str, list[float]]:
        observed_bounds = {
            row.name: [row.low, row.high] for row in stats if row.low is not None
        }
        return {name: observed_bounds.get(name, [0.0, 0.0]) for name in self["scaled"]}


class FittedNumericEncoding(EncoderSettings):
    """The ordinal, binary and min-max parts of a fitted encoding, which need no learned levels."""

    bounds = declare_param("bounds", "the minimum and maximum of each scaled column")

    def numeric_variables(self) -> dict[str, str]:
        """Map the ordinal, binary and scaled variables to their SQL expressions. Nulls scale to 0."""
        binary_exprs = {
            f"{name}_bin": f"IF({quoted(name)} > {literal(threshold)}, 1, 0)"
            for name, threshold in self["binary"].items()
        }
        scaled_exprs = {
            f"{name}_mms": f"coalesce({min_max_scale(expr, *self['bounds'][name])}, 0D)"
            for name, expr in self._amounts().items()
        }
        return self._ranks() | binary_exprs | scaled_exprs


class _VariableSelectionParams(EncoderSettings):
    keep = declare_param(
        "keep", "the variables to produce; a name that ends in * is a prefix"
    )
    exclude = declare_param(
        "exclude", "the variables not to produce, named in the same way"
    )
    defaults = EncoderSettings.defaults | {"keep": ["*"], "exclude": []}


class Encoder(_VariableSelectionParams, Estimator):
    """Fits the configured encodings, learning all levels and bounds in a single aggregation.

    Every level becomes a column, so this suits low-cardinality data, e.g. after grouping rare levels. More than
    100,000 variables raise an error. Use ``dictionary.DictionaryEncoder`` for unbounded cardinality.
    """

    def _fit(self, dataset: DataFrame) -> "EncoderModel":
        stats_df = self._seen(dataset).where(f"level IS NULL OR n >= {self['minRows']}")
        stats = collect_bounded(
            stats_df,
            MAX_VARIABLES,
            "variables for a wide table; group the rare levels first",
        )
        column_levels = sorted(
            (row.name, row.level) for row in stats if row.level is not None
        )
        levels = {
            name: [level for column, level in column_levels if column == name]
            for name in self["oneHot"]
        }
        return self._copyValues(EncoderModel(levels=levels, bounds=self._bounds(stats)))

    def follows_from(self, cleaner: CleanerModel) -> bool:
        """Return whether the fitted cleaner has all the state that ``fit_after`` needs."""
        required_stats = dict.fromkeys(self["oneHot"], "kept") | dict.fromkeys(
            self["scaled"], "extremes"
        )
        has_required_stats = all(
            stat in cleaner["learned"].get(name, ())
            for name, stat in required_stats.items()
        )
        return has_required_stats and self["minRows"] == 1 and self["nullLevel"] is None

    def fit_after(self, cleaner: CleanerModel) -> "EncoderModel":
        """Build the model from the cleaner's state without a scan. Equivalent to fitting on its cleaned training data."""
        levels = {name: cleaner.levels(name) for name in self["oneHot"]}
        bounds = {name: cleaner.extremes(name) for name in self["scaled"]}
        return self._copyValues(EncoderModel(levels=levels, bounds=bounds))


class EncoderModel(_VariableSelectionParams, FittedNumericEncoding, Model):
    """Applies a fitted encoding. Unseen levels encode as all zeros, and scaled values may fall outside [0, 1].

    As a pipeline stage it appends ``features``, an array of the variables in the order of ``variables()``.
    """

    levels = declare_param("levels", "the sorted levels of each one-hot column")

    def variables(self) -> dict[str, str]:
        """Map every encoded variable to its SQL expression."""
        indicators = {
            f"{name}_{level}": f"int({expr} <=> {literal(level)})"
            for name, expr in self._labels().items()
            for level in self._chosen_levels(name)
        }
        return indicators | self.numeric_variables()

    def _chosen_levels(self, name: str) -> list[str]:
        return [
            level
            for level in self["levels"][name]
            if is_selected(f"{name}_{level}", self["keep"], self["exclude"])
        ]

    def numeric_variables(self) -> dict[str, str]:
        all_variables = super().numeric_variables()
        return {
            name: sql
            for name, sql in all_variables.items()
            if is_selected(name, self["keep"], self["exclude"])
        }

    def hot_levels(self) -> str:
        """Return SQL for the sparse encoding: an array of the names of a row's one-hot variables that equal 1."""
        name_arrays = [
            f"IF({is_in(expr, self._chosen_levels(name))}, array(concat({literal(name + '_')}, {expr})), array())"
            for name, expr in self._labels().items()
        ]
        return f"concat({', '.join(name_arrays)})"

    def wide_table(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns, followed by one column per variable."""
        variables = self.variables()
        columns = dict(zip(column_names(variables).values(), variables.values()))
        return df.selectExpr(*map(quoted, keep), *alias_expressions(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.variables():
            raise ValueError("none of the chosen variables exists")
        array_exprs = [
            _one_hot_array(expr, self._chosen_levels(name))
            for name, expr in self._labels().items()
        ]
        array_exprs.append(feature_array(self.numeric_variables().values()))
        return with_columns(dataset, {"features": f"concat({', '.join(array_exprs)})"})


def _one_hot_array(category_expr: str, levels: Sequence[str]) -> str:
    """Return SQL for a one-hot array that needs only one lookup, by slicing a single 1 padded with zeros."""
    num_levels = len(levels)
    padded = f"concat(array_repeat(0D, {num_levels}), array(1D), array_repeat(0D, {num_levels}))"
    start = map_lookup(
        category_expr,
        {level: num_levels + 1 - index for index, level in enumerate(levels)},
        "1",
    )
    return f"slice({padded}, {start}, {num_levels})"


def feature_array(exprs: Iterable[str]) -> str:
    """Return SQL that packs the expressions into one array of doubles."""
    return array(f"double({expr})" for expr in exprs)


def target_encoding(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    target: str,
    min_samples_leaf: int = DEFAULT_MIN_SAMPLES_LEAF,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Compute each category's mean target within each group, shrunk toward the group mean (Micci-Barreca 2001).

    The category mean's weight follows a sigmoid of width ``smoothing`` and is 0.5 at ``min_samples_leaf`` rows.
    Returns one row per group, ``variable`` and ``category``, with ``n``, ``group_mean`` and ``encoded``.
    """
    unpivoted_df = unpivot_variables(
        df, {name: f"string({quoted(name)})" for name in columns}, [*by, target]
    )
    totals_df = aggregate_by(
        unpivoted_df,
        [*by, "variable", "value"],
        n=f"count({quoted(target)})",
        total=f"sum(double({quoted(target)}))",
    )
    group_window = f"OVER (PARTITION BY {identifier_list(by)}, variable)"
    weight = sigmoid(f"(n - {min_samples_leaf}) / {literal(float(smoothing))}")
    with_mean_df = totals_df.selectExpr(
        "*",
        f"try_divide(sum(total) {group_window}, sum(n) {group_window}) AS group_mean",
    )
    return with_mean_df.selectExpr(
        *by,
        "variable",
        "value AS category",
        "n",
        "group_mean",
        f"IF(n = 0, group_mean, {weight} * total / n + (1 - {weight}) * group_mean) AS encoded",
    )
