"""Exploratory data analysis reports for profiling a loan portfolio before modelling."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallycast.operators import profiling
from tallycast.operators.cleaning import find_outliers
from tallycast.operators.correlation import absolute_correlations
from tallycast.operators.density import density_curves
from tallycast.operators.relational import aggregate_by
from tallycast.plans.loans.preparation import (
    CATEGORICAL_COLUMNS,
    LOAN_KEY,
    ORDINAL_LEVELS,
    clean_loans,
    with_targets,
)
from tallycast.sources.schemas import LOANS
from tallycast.sources.storage import materialize

NUMERIC_COLUMNS = LOANS.of_type("double")
NULLABLE_STRING_COLUMNS = ["descripcion", "empleo", "antiguedad_empleo"]
OUTLIER_CHECK_COLUMNS = [
    "ingresos",
    "principal",
    "imp_cuota",
    "imp_recuperado",
    "dti",
    "porc_uso_revolving",
]


def duplicates(loans: DataFrame) -> DataFrame:
    """Count duplicate rows three ways: on all columns, ignoring the client id, and ignoring both ids."""
    ignored_columns = {
        "repeats_without_client": "id_cliente",
        "repeats_without_ids": "id_prestamo",
    }
    return profiling.duplicate_counts(loans, ignored_columns)


def value_counts(loans: DataFrame) -> DataFrame:
    """Return complete, ranked frequency tables for the nullable string columns."""
    return profiling.value_counts(loans, NULLABLE_STRING_COLUMNS)


def category_frequencies(loans: DataFrame) -> DataFrame:
    """Compute the relative frequency of each value of the categorical predictors and the loan status."""
    return profiling.category_frequencies(
        loans, [*CATEGORICAL_COLUMNS, *ORDINAL_LEVELS, "estado"]
    )


def summary(loans: DataFrame) -> DataFrame:
    """Compute the moments, min, max and exact quartiles of each numeric column."""
    return profiling.describe(loans, NUMERIC_COLUMNS)


def densities(loans: DataFrame) -> DataFrame:
    """Estimate a density curve for each numeric column."""
    return density_curves(loans, NUMERIC_COLUMNS)


def correlations(loans: DataFrame) -> DataFrame:
    """Compute the absolute correlation of every pair of numeric columns, using pairwise-complete rows."""
    return absolute_correlations(loans, {name: name for name in NUMERIC_COLUMNS})


def outlying_loans(loans: DataFrame) -> DataFrame:
    """Return the distinct loans with an amount or ratio more than four standard deviations from its mean."""
    projected = loans.select(*LOAN_KEY, *OUTLIER_CHECK_COLUMNS)
    return find_outliers(
        projected,
        OUTLIER_CHECK_COLUMNS,
        keep=LOAN_KEY,
        prepare=lambda df: df.distinct(),
    )


def outlying_values(loans: DataFrame) -> DataFrame:
    """Count the occurrences of each outlier value, treating nulls as 0. Frequent values are likely placeholders."""
    return aggregate_by(
        find_outliers(loans, OUTLIER_CHECK_COLUMNS, fill=0.0),
        ["variable", "value"],
        n="count(*)",
    )


def repayment_ratios(loans: DataFrame) -> DataFrame:
    """Summarize the repaid-to-principal and recovered-to-principal ratios of the cleaned loans."""
    funded_loans = clean_loans(loans).where("principal <> 0")
    ratios = funded_loans.selectExpr(
        "imp_amortizado / principal AS r_amortizado_principal",
        "imp_recuperado / principal AS r_recuperado_principal",
    )
    return profiling.describe(materialize(ratios), ratios.columns)


def recovery_by_status(loans: DataFrame) -> DataFrame:
    """Compute the mean recovered amount of the cleaned loans by status."""
    loans_with_status = clean_loans(loans).where("estado IS NOT NULL")
    return aggregate_by(
        loans_with_status,
        ["estado"],
        n="count(*)",
        mean_recovered="avg(imp_recuperado)",
    )


def default_rate(loans: DataFrame) -> DataFrame:
    """Return one row with the default rate and the mean EAD and LGD targets of the cleaned loans."""
    return aggregate_by(
        with_targets(clean_loans(loans)),
        [],
        n_loans="count(*)",
        n_defaults="count_if(target_pd = 1)",
        default_pct="try_divide(100 * count_if(target_pd = 1), count(*))",
        mean_ead="avg(target_ead)",
        mean_lgd="avg(target_lgd)",
    )


REPORTS: tuple[Callable[[DataFrame], DataFrame], ...] = (
    profiling.overview,
    duplicates,
    value_counts,
    category_frequencies,
    summary,
    densities,
    correlations,
    outlying_loans,
    outlying_values,
    repayment_ratios,
    recovery_by_status,
    default_rate,
)
