"""Credit risk queries over a data directory. Intermediate output is written to the session's scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from tallycast.plans.loans import exploration, preparation
from tallycast.plans.loans.preparation import LOAN_KEY, MODELS, TARGETS
from tallycast.sources.ingest import ingest_loans
from tallycast.sources.schemas import CSV_RECORDS, LOAN_APPLICATIONS, LOANS, MODEL_TERMS
from tallycast.sources.storage import materialize, new_scratch_path
from tallycast.sources.tables import read_table, table_path


def _load_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.clean_loans(read_table(spark, data_dir, LOANS, raw=True))


def loan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw loan records and return each with its typed values or its rejection reason."""
    return ingest_loans(
        spark, table_path(data_dir, CSV_RECORDS), new_scratch_path(spark, "loan-ingest")
    )


def loan_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loans, drop clients above the income cap and impute missing values."""
    return _load_clean_loans(spark, data_dir)


def loan_income_cap_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans excluded by the income cap."""
    return preparation.get_income_cap_rejects(
        read_table(spark, data_dir, LOANS, raw=True)
    )


def loan_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's targets: default flag (PD), outstanding fraction (EAD) and fraction of that lost (LGD)."""
    labelled_df = preparation.with_targets(_load_clean_loans(spark, data_dir))
    return labelled_df.select(
        *LOAN_KEY, "target_pd", "pendiente", "target_ead", "target_lgd"
    )


def loan_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate loan rows, both including and ignoring their IDs."""
    return exploration.duplicates(read_table(spark, data_dir, LOANS))


def loan_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full, ranked value counts for the string columns that have missing values."""
    return exploration.value_counts(read_table(spark, data_dir, LOANS))


def loan_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative frequency of each value in the categorical loan columns."""
    return exploration.category_frequencies(read_table(spark, data_dir, LOANS))


def loan_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moments, minimum, maximum and exact quartiles of each numeric loan column."""
    return exploration.summary(read_table(spark, data_dir, LOANS))


def loan_repayment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fractions of the principal that were repaid and recovered."""
    return exploration.repayment_ratios(read_table(spark, data_dir, LOANS, raw=True))


def loan_recovery_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean recovered amount for each loan status."""
    return exploration.recovery_by_status(read_table(spark, data_dir, LOANS, raw=True))


def loan_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's default rate, mean exposure and mean loss."""
    return exploration.default_rate(read_table(spark, data_dir, LOANS, raw=True))


def loan_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density estimate for each numeric loan column."""
    return exploration.densities(read_table(spark, data_dir, LOANS))


def loan_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute pairwise correlations of the numeric loan columns, including those with nulls."""
    return exploration.correlations(read_table(spark, data_dir, LOANS))


def loan_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans with an amount or ratio more than four standard deviations from its mean."""
    return exploration.outlying_loans(read_table(spark, data_dir, LOANS, raw=True))


def loan_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each outlier value, which helps detect sentinel values."""
    return exploration.outlying_values(read_table(spark, data_dir, LOANS, raw=True))
