"""Clean raw loans, derive the PD, EAD and LGD training targets, and encode the predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallycast.functions import credit
from tallycast.functions.numeric import clamp
from tallycast.functions.sql import alias_expressions
from tallycast.operators.cleaning import (
    clamp_columns,
    fill_missing,
    recode,
    nullify_non_finite,
)
from tallycast.operators.encoding import Encoder, EncoderModel
from tallycast.operators.relational import (
    with_columns,
    deduplicate_rows,
    salted_join,
    aggregate_by,
)
from tallycast.sources.schemas import LOAN_OUTCOMES, LOAN_PREDICTORS, LOANS

LOAN_KEY = list(LOANS.key)
MODELS = ("pd", "ead", "lgd")
TARGETS = [f"target_{model}" for model in MODELS]

INCOME_CAP = 300_000

# Maps rare housing types and loan purposes to their replacement categories. Spellings match the source data.
MERGED_CATEGORIES = {
    "vivienda": dict.fromkeys(["ANY", "NONE", "OTHER"], "MORTGAGE"),
    "finalidad": dict.fromkeys(
        ["educational", "reneweable_energy", "wedding"], "others"
    ),
}

# Ordered levels for employment length and rating. Any other value in either column is encoded as UNKNOWN_RANK.
ORDINAL_LEVELS = {
    "antiguedad_empleo": [
        "unknown",
        "< 1 year",
        "1 year",
        "2 years",
        "3 years",
        "4 years",
        "5 years",
        "6 years",
        "7 years",
        "8 years",
        "9 years",
        "10+ years",
    ],
    "rating": ["A", "B", "C", "D", "E", "F", "G"],
}
UNKNOWN_RANK = 12

CATEGORICAL_COLUMNS = ["ingresos_verificados", "vivienda", "finalidad", "num_cuotas"]
NUMERIC_COLUMNS = [
    "ingresos",
    "dti",
    "num_lineas_credito",
    "porc_uso_revolving",
    "principal",
    "tipo_interes",
    "imp_cuota",
]
PERCENTAGE_BOUNDS = {"dti": [0, 100], "porc_uso_revolving": [0, 100]}
NULL_LEVEL = "nan"


def get_clients_above_cap(loans: DataFrame, cap: float = INCOME_CAP) -> DataFrame:
    """Return the clients that have a deduplicated loan with income above the cap, with their ``client_max_income``.

    Duplicates of a loan have the same income, so only the few rows above the cap need to be deduplicated. When
    ``loans`` has the raw values of a stored table, the income filter is pushed down to the scan.
    """
    above_cap = nullify_non_finite(
        loans.where(f"ingresos > {cap} AND ingresos < double('inf')")
    )
    return aggregate_by(
        deduplicate_rows(above_cap, "id_cliente"),
        ["id_cliente"],
        client_max_income="max(ingresos)",
    )


def _join_clients_above_cap(loans: DataFrame, cap: float, how: str) -> DataFrame:
    deduplicated = deduplicate_rows(nullify_non_finite(loans), "id_cliente")
    return salted_join(
        deduplicated,
        get_clients_above_cap(loans, cap),
        "id_cliente",
        how,
        spread_by=["id_prestamo"],
    )


def fill_nulls_and_merge_categories(loans: DataFrame) -> DataFrame:
    """Fill nulls and merge rare categories in whichever loan columns are present. Requires no fitted statistics."""
    fill_values = dict.fromkeys(LOANS.of_type("double"), 0.0) | {
        "antiguedad_empleo": "unknown"
    }
    columns = loans.columns
    filled = fill_missing(
        loans, {name: value for name, value in fill_values.items() if name in columns}
    )
    return recode(
        filled,
        {
            name: mapping
            for name, mapping in MERGED_CATEGORIES.items()
            if name in columns
        },
    )


def clean_loans(loans: DataFrame, cap: float = INCOME_CAP) -> DataFrame:
    """Deduplicate loans, drop all loans of clients above the income cap, fill nulls and merge rare categories."""
    eligible_loans = _join_clients_above_cap(loans, cap, "left_anti")
    return fill_nulls_and_merge_categories(
        eligible_loans.select(*LOAN_KEY, *LOAN_PREDICTORS, *LOAN_OUTCOMES)
    )


def get_income_cap_rejects(loans: DataFrame, cap: float = INCOME_CAP) -> DataFrame:
    """Return the loans rejected by the income cap, including those rejected only due to the client's other loans."""
    rejected_loans = _join_clients_above_cap(loans, cap, "inner")
    return rejected_loans.selectExpr(
        *LOAN_KEY,
        "ingresos",
        f"(ingresos > {cap}) IS TRUE AS over_cap",
        "client_max_income",
    )


def with_targets(
    cleaned_loans: DataFrame, lgd_when_repaid: float = 0.0, clamped: bool = True
) -> DataFrame:
    """Append the PD, EAD and LGD targets and ``pendiente``, the outstanding balance.

    ``lgd_when_repaid`` is the LGD of a loan with no outstanding balance. Overpayments and large recoveries push
    EAD and LGD outside [0, 1] unless ``clamped`` is true.
    """
    outstanding = "(principal - imp_amortizado)"
    ratios = {
        "target_ead": credit.exposure_at_default(outstanding, "principal"),
        "target_lgd": credit.loss_given_default(
            "imp_recuperado", outstanding, lgd_when_repaid
        ),
    }
    if clamped:
        ratios = {name: clamp(ratio, 0.0, 1.0) for name, ratio in ratios.items()}
    return with_columns(
        cleaned_loans,
        {"target_pd": credit.default_flag("estado"), "pendiente": outstanding} | ratios,
    )


def build_encoder_settings(
    columns: Sequence[str] = LOAN_PREDICTORS, scale_ranks: bool = False
) -> dict[str, object]:
    """Build the ``Encoder`` parameters for the given predictors. ``scale_ranks`` also scales the ordinal encodings."""
    ordinal_levels = {
        name: levels for name, levels in ORDINAL_LEVELS.items() if name in columns
    }
    scaled_ordinals = [f"{name}_oe" for name in ordinal_levels] if scale_ranks else []
    return {
        "oneHot": [name for name in CATEGORICAL_COLUMNS if name in columns],
        "nullLevel": NULL_LEVEL,
        "ordinal": ordinal_levels,
        "unknownRank": UNKNOWN_RANK,
        "binary": {"num_derogatorios": 0} if "num_derogatorios" in columns else {},
        "scaled": scaled_ordinals
        + [name for name in NUMERIC_COLUMNS if name in columns],
    }


def prepare_datamart_inputs(cleaned_loans: DataFrame) -> tuple[DataFrame, EncoderModel]:
    """Clamp percentages to [0, 100] and add the targets, then return the loans and an encoder fitted on them."""
    prepared = with_targets(clamp_columns(cleaned_loans, PERCENTAGE_BOUNDS))
    return prepared, Encoder(**build_encoder_settings(scale_ranks=True)).fit(prepared)


def encode_sparse(
    df: DataFrame,
    encoder_model: EncoderModel,
    leading_cols: Sequence[str],
    trailing_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the encoded variables between the given columns, listing the active one-hot levels in ``hot_levels``."""
    encoded_exprs = {
        "hot_levels": encoder_model.hot_levels()
    } | encoder_model.numeric_variables()
    return df.selectExpr(
        *leading_cols, *alias_expressions(encoded_exprs), *trailing_cols
    )
