"""Schemas and primary keys of the input tables."""

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """An input table definition. Rows with the same ``key`` are duplicates; files may omit ``optional`` columns."""

    name: str
    key: tuple[str, ...]
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def of_type(self, *dtypes: str) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype in dtypes]

    def require_columns(self, actual_columns: Collection[str], path: str) -> None:
        if missing := [
            name
            for name in self.columns
            if name not in actual_columns and name not in self.optional
        ]:
            raise ValueError(
                f"{path} lacks these columns of {self.name}: {', '.join(missing)}"
            )


LEADS = TableSpec(
    "leads",
    key=("id",),
    columns={
        "id": "bigint",
        "origen": "string",
        "fuente": "string",
        "no_enviar_email": "string",
        "no_llamar": "string",
        "ult_actividad": "string",
        "ambito": "string",
        "ocupacion": "string",
        "conociste_google": "string",
        "conociste_revista": "string",
        "conociste_facebook": "string",
        "conociste_referencias": "string",
        "descarga_lm": "string",
        "visitas_total": "bigint",
        "tiempo_en_site_total": "double",
        "paginas_vistas_visita": "double",
        "score_actividad": "double",
        "score_perfil": "double",
        "compra": "int",
    },
    optional=("compra",),
)

LEAD_SEGMENTS = TableSpec(
    "lead_segments", key=("id",), columns={"id": "bigint", "segmento": "int"}
)

DAILY_SALES = TableSpec(
    "daily_sales",
    key=("date", "store_id", "item_id"),
    columns={
        "date": "date",
        "store_id": "string",
        "item_id": "string",
        "event_name_1": "string",
        "month": "int",
        "wday": "int",
        "weekday": "string",
        "sell_price": "double",
        "sales": "bigint",
    },
)

FORECAST_INPUT = TableSpec(
    "forecast_input", key=DAILY_SALES.key, columns=DAILY_SALES.columns
)

SALES_RESTATEMENTS = TableSpec(
    "sales_restatements",
    key=("restatement_id",),
    columns={
        "restatement_id": "bigint",
        "received_at": "timestamp",
        **DAILY_SALES.columns,
    },
)

SERIES_LABELS = TableSpec(
    "series_labels", key=("productf",), columns={"productf": "string"}
)

SERIES_TERMS = TableSpec(
    "series_terms",
    key=("term_id",),
    columns={
        "term_id": "bigint",
        "store_id": "string",
        "item_id": "string",
        "feature": "string",
        "weight": "double",
    },
)

_LOAN_PREDICTORS = {
    "ingresos_verificados": "string",
    "vivienda": "string",
    "finalidad": "string",
    "num_cuotas": "string",
    "antiguedad_empleo": "string",
    "rating": "string",
    "ingresos": "double",
    "dti": "double",
    "num_lineas_credito": "double",
    "porc_uso_revolving": "double",
    "principal": "double",
    "tipo_interes": "double",
    "imp_cuota": "double",
    "num_derogatorios": "double",
}
_LOAN_OUTCOMES = {
    "estado": "string",
    "imp_amortizado": "double",
    "imp_recuperado": "double",
}
_LOAN_EXTRA_COLUMNS = {
    "empleo": "string",
    "descripcion": "string",
    "num_meses_desde_ult_retraso": "double",
    "porc_tarjetas_75p": "double",
    "num_hipotecas": "double",
    "num_cancelaciones_12meses": "double",
}
LOAN_PREDICTORS = tuple(_LOAN_PREDICTORS)
LOAN_OUTCOMES = tuple(_LOAN_OUTCOMES)

LOANS = TableSpec(
    "loans",
    key=("id_cliente", "id_prestamo"),
    columns={
        "id_cliente": "bigint",
        "id_prestamo": "bigint",
        **_LOAN_PREDICTORS,
        **_LOAN_OUTCOMES,
        **_LOAN_EXTRA_COLUMNS,
    },
    optional=(*_LOAN_OUTCOMES, *_LOAN_EXTRA_COLUMNS),
)

LOAN_APPLICATIONS = TableSpec(
    "loan_applications",
    key=("application_id",),
    columns={
        "application_id": "bigint",
        "submitted_at": "timestamp",
        "principal": "double",
        "finalidad": "string",
        "num_cuotas": "string",
        "ingresos": "double",
    },
)

MODEL_TERMS = TableSpec(
    "model_terms",
    key=("term_id",),
    columns={
        "term_id": "bigint",
        "model_name": "string",
        "kind": "string",
        "field_name": "string",
        "category": "string",
        "lo": "double",
        "hi": "double",
        "weight": "double",
    },
)

CSV_RECORDS = TableSpec(
    "csv_records",
    key=("record_id",),
    columns={
        "record_id": "bigint",
        "layout": "string",
        "file_name": "string",
        "record_no": "bigint",
        "body": "string",
    },
)

TABLES = (
    LEADS,
    LEAD_SEGMENTS,
    DAILY_SALES,
    FORECAST_INPUT,
    SALES_RESTATEMENTS,
    SERIES_TERMS,
    LOANS,
    LOAN_APPLICATIONS,
    MODEL_TERMS,
    CSV_RECORDS,
)
