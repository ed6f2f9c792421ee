"""Filter, deduplicate, clean and encode raw leads to produce the input for every lead model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallycast.functions.sql import alias_expressions, row_hash, literal
from tallycast.operators.cleaning import Cleaner
from tallycast.operators.encoding import (
    Encoder,
    feature_array,
    is_selected,
    get_variable_expressions,
)
from tallycast.operators.relational import deduplicate_rows, salted_join, aggregate_by
from tallycast.sources.schemas import LEADS
from tallycast.sources.storage import materialize

CONVERTED_CONDITION = "compra = 1"

# Maps each exclusion reason to the (column, value) pair that triggers it.
CONTACT_EXCLUSION_RULES = {
    "no_email": ("no_enviar_email", "Yes"),
    "no_call": ("no_llamar", "Yes"),
    "bounced": ("ult_actividad", "Email Bounced"),
}

# Cleaning settings: labels for missing and rare categories, rare-category threshold, imputation and outlier bounds.
UNKNOWN_LABEL = "DESCONOCIDO"
RARE_LABEL = "OTROS"
MIN_CATEGORY_FREQUENCY = 0.02
MODE_IMPUTED_COLUMNS = ["ocupacion", "ambito"]
CLAMP_BOUNDS = {"visitas_total": [0, 50], "paginas_vistas_visita": [0, 20]}

STRING_COLUMNS = LEADS.of_type("string")
NUMERIC_COLUMNS = ["visitas_total", *LEADS.of_type("double")]
CATEGORICAL_COLUMNS = [
    "origen",
    "fuente",
    "ult_actividad",
    "ambito",
    "ocupacion",
    "descarga_lm",
]

_EXCLUSION_REASON_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN {column} = {literal(value)} THEN '{reason}'"
        for reason, (column, value) in CONTACT_EXCLUSION_RULES.items()
    )
)


def apply_contact_exclusions(leads: DataFrame) -> DataFrame:
    """Filter out leads that match a contact exclusion rule. Nulls do not count as opt-outs."""
    return leads.where(
        " AND ".join(
            f"NOT {column} <=> {literal(value)}"
            for column, value in CONTACT_EXCLUSION_RULES.values()
        )
    )


def get_contactable_leads(leads: DataFrame) -> DataFrame:
    """Apply the contact exclusions and deduplicate repeated form submissions, keeping the smallest id."""
    return deduplicate_rows(apply_contact_exclusions(leads), "id")


def form_fingerprint(leads: DataFrame) -> str:
    """Return a SQL expression that hashes every column except ``id``."""
    return row_hash({name: dtype for name, dtype in leads.dtypes if name != "id"})


def get_excluded_leads(leads: DataFrame) -> DataFrame:
    """Return each excluded lead id with its first matching reason and, for duplicates, the original id."""
    fingerprints = leads.selectExpr(
        "id",
        f"{form_fingerprint(leads)} AS form",
        f"{_EXCLUSION_REASON_SQL} AS refusal",
    )
    distinct_leads = materialize(fingerprints.distinct())
    duplicate_groups = aggregate_by(
        distinct_leads, ["form"], first_id="min(id)", last_id="max(id)"
    ).where("first_id < last_id")
    reasons = salted_join(
        distinct_leads, duplicate_groups, "form", "left", spread_by=["id"]
    ).selectExpr(
        "id",
        "IF(first_id < id, 'duplicate', refusal) AS reason",
        "IF(first_id < id, first_id, NULL) AS duplicate_of",
    )
    return reasons.where("reason IS NOT NULL")


def build_cleaner(
    columns: list[str] = STRING_COLUMNS + NUMERIC_COLUMNS,
    labelled: list[str] = STRING_COLUMNS,
) -> Cleaner:
    """Build a cleaner for ``columns``. Null strings are filled with ``UNKNOWN_LABEL`` only in ``labelled`` columns."""
    string_cols = [name for name in columns if name in STRING_COLUMNS]
    return Cleaner(
        constants={
            name: UNKNOWN_LABEL
            for name in string_cols
            if name in labelled and name not in MODE_IMPUTED_COLUMNS
        },
        modes=[name for name in string_cols if name in MODE_IMPUTED_COLUMNS],
        medians=[name for name in columns if name in NUMERIC_COLUMNS],
        grouped=string_cols,
        minShare=MIN_CATEGORY_FREQUENCY,
        rareLabel=RARE_LABEL,
        limits={
            name: bounds for name, bounds in CLAMP_BOUNDS.items() if name in columns
        },
    )


def build_encoder(
    columns: list[str], keep: Sequence[str] = ("*",), exclude: Sequence[str] = ()
) -> Encoder:
    """Build an encoder that one-hot encodes strings, min-max scales numerics and outputs the selected variables."""
    string_cols, numeric_cols = (
        [name for name in columns if name in group]
        for group in (STRING_COLUMNS, NUMERIC_COLUMNS)
    )
    return Encoder(
        oneHot=string_cols, scaled=numeric_cols, keep=list(keep), exclude=list(exclude)
    )


def get_source_columns(variables: Sequence[str]) -> list[str]:
    """Return the raw columns from which the given datamart variables may be derived."""
    return [
        column
        for column in CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
        if is_selected(column, variables)
        or any(name.startswith(f"{column}_") for name in variables)
    ]


def clean_leads(leads: DataFrame) -> DataFrame:
    """Fit a cleaner on the contactable leads and apply it to them."""
    contactable = materialize(get_contactable_leads(leads))
    return build_cleaner().fit(contactable).transform(contactable)


def build_datamart(
    leads: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
) -> DataFrame:
    """Build the numeric feature table: ``id``, ``compra`` and one column per variable encoded from ``columns``."""
    return encode_contactable(
        materialize(get_contactable_leads(leads).select("id", *columns, "compra")),
        columns,
    )


def encode_contactable(
    contactable: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
) -> DataFrame:
    """Build the datamart from contactable leads that are already materialized."""
    cleaner_model = build_cleaner(columns).fit(contactable)
    cleaned = cleaner_model.transform(
        contactable.selectExpr(
            "id", *columns, f"IF({CONVERTED_CONDITION}, 1, 0) AS compra"
        )
    )
    return (
        build_encoder(columns)
        .fit_after(cleaner_model)
        .wide_table(cleaned, keep=["id", "compra"])
    )


def encoded_blocks(leads: DataFrame) -> dict[str, DataFrame]:
    """Return the features as two narrow tables: ``levels`` (active one-hot levels) and ``numbers`` (numeric values)."""
    columns = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
    contactable = materialize(get_contactable_leads(leads).select("id", *columns))
    cleaner_model = build_cleaner(columns).fit(contactable)
    cleaned = cleaner_model.transform(contactable)
    encoder_model = build_encoder(columns).fit_after(cleaner_model)
    return {
        "levels": cleaned.selectExpr(
            "id", f"sort_array({encoder_model.hot_levels()}) AS hot_levels"
        ),
        "numbers": cleaned.selectExpr(
            "id", *alias_expressions(encoder_model.numeric_variables())
        ),
    }


def get_predictor_expressions(datamart: DataFrame) -> dict[str, str]:
    """Map each datamart variable, excluding the id and label, to its SQL expression."""
    return get_variable_expressions(datamart, exclude=["id", "compra"])


def assemble_features(
    datamart: DataFrame, feature_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the id, the label and a ``features`` array of the given variables (all predictors by default)."""
    expressions = get_predictor_expressions(datamart)
    if missing := [name for name in feature_names or () if name not in expressions]:
        raise ValueError(f"the datamart lacks these variables: {missing}")
    selected = (
        expressions.values()
        if feature_names is None
        else [expressions[name] for name in feature_names]
    )
    return datamart.selectExpr("id", "compra", f"{feature_array(selected)} AS features")
