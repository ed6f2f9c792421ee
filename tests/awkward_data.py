"""Generators for small edge-case test tables. All data is synthetic, including the corrupt records."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.sources import schemas
from tallycast.sources.schemas import TableSpec
from tallycast.sources.tables import table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a.b",
    "tick`s",
    "it's",
    'say "hi", then go',
    "back\\slash",
    "two\nlines",
    "${env:HOME}",
    "50% #2",
    "café",
    "café",
    "Ａ",
    "\U0001f600",
    "nan",
    "x" * 1200,
]
NON_FINITE = [None, math.nan, math.inf, -math.inf]
BIG_ID = 2**62
FIRST_DAY = datetime.date(2023, 9, 1)
HISTORY_DAYS = 122


def write_rows(data_dir: Path, table: TableSpec, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path(str(data_dir), table))


def write_empty_tables(data_dir: Path) -> None:
    for table in schemas.TABLES:
        write_rows(data_dir, table, [])


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    leads = _generate_leads(rng)
    history = _generate_sales_history(rng)
    loans = _generate_loans(rng)
    tables = {
        "leads": leads,
        "lead_segments": _generate_segments(rng, leads),
        "daily_sales": history,
        "forecast_input": _generate_forecast_input(rng),
        "sales_restatements": _generate_restatements(rng),
        "series_terms": _generate_series_terms(rng),
        "loans": loans,
        "loan_applications": _generate_applications(rng),
        "model_terms": _generate_model_terms(rng),
        "csv_records": _records(rng, leads, history, loans),
    }
    for table in schemas.TABLES:
        write_rows(data_dir, table, tables[table.name])


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, and add skew by repeating one row until it makes up about a third of the table."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _maybe_replace(
    rng: random.Random, value, replacements=(None,), share: float = 0.08
):
    return rng.choice(replacements) if rng.random() < share else value


def _generate_leads(rng: random.Random) -> list[dict]:
    forms = []
    for _ in range(420):
        seconds_on_site = round(rng.expovariate(1 / 400), 1)
        activity = rng.choice(
            ["SMS Sent", "Email Opened", "Chat Conversation", "email bounced"]
        )
        forms.append(
            {
                "origen": _maybe_replace(
                    rng,
                    rng.choice(["API", "api", "Landing Page Submission"]),
                    [None, "OTROS"],
                ),
                "fuente": rng.choice(
                    [
                        "Google",
                        "google",
                        "GOOGLE",
                        *EDGE_CASE_STRINGS,
                        f"rare {rng.random()}",
                    ]
                ),
                "no_enviar_email": _maybe_replace(rng, "No", ["Yes", "yes", None]),
                "no_llamar": _maybe_replace(rng, "No", ["Yes", "Yes ", None]),
                "ult_actividad": _maybe_replace(
                    rng, activity, ["Email Bounced", None, "DESCONOCIDO"], 0.05
                ),
                "ambito": None,
                "ocupacion": rng.choice(["Student", "student", "Retired", None]),
                "conociste_google": _maybe_replace(rng, "No", ["Yes", None], 0.5),
                "conociste_revista": _maybe_replace(rng, "No", ["Yes", None], 0.02),
                "conociste_facebook": None,
                "conociste_referencias": f"never twice {rng.random()}",
                "descarga_lm": rng.choice(["Yes", "No"]),
                "visitas_total": _maybe_replace(
                    rng, rng.randrange(12), [None, -3, 400]
                ),
                "tiempo_en_site_total": _maybe_replace(
                    rng, seconds_on_site, [*NON_FINITE, 0.0]
                ),
                "paginas_vistas_visita": _maybe_replace(
                    rng, rng.randrange(90) / 4, [*NON_FINITE, -1.0]
                ),
                "score_actividad": rng.choice(NON_FINITE),
                "score_perfil": _maybe_replace(rng, 0.1),
                "compra": _maybe_replace(
                    rng,
                    int(
                        rng.random()
                        < seconds_on_site / 1500 + 0.4 * (activity == "SMS Sent")
                    ),
                    [2],
                    0.02,
                ),
            }
        )
    base_form = forms[0] | {
        "no_enviar_email": "No",
        "no_llamar": None,
        "ult_actividad": "SMS Sent",
    }
    forms += [
        base_form
        | {
            "tiempo_en_site_total": rng.choice([0.0, -0.0]),
            "score_actividad": rng.choice(NON_FINITE),
        }
        for _ in range(150)
    ]
    forms += rng.sample(forms, 30)
    ids = rng.sample(range(BIG_ID, BIG_ID + 5000), len(forms) - 1) + [-7]
    return _add_duplicates(
        rng, [form | {"id": lead_id} for form, lead_id in zip(forms, ids)]
    )


def _generate_segments(rng: random.Random, leads: list[dict]) -> list[dict]:
    ids = sorted({lead["id"] for lead in leads} | {1, 2})
    rows = [
        {"id": lead_id, "segmento": rng.choice([0, 1, 1, 3, 5, -2, 40, None])}
        for lead_id in ids
        if rng.random() < 0.85
    ]
    for i, row in enumerate(rng.sample(rows, 3)):
        row["segmento"] = 90 + i
    return _add_duplicates(rng, rows)


# (store, item, number of trailing days of sales history)
SERIES = [
    ("AA_0", "TEA_1", HISTORY_DAYS),
    ("AA_1", "TEA_1", HISTORY_DAYS),
    ("aa_0", "TEA_1", 90),
    ("AA", "0_TEA_1", 70),
    ("AA_0", "NEVER_PRICED", 80),
    ("AA_0", "NEVER_SOLD", 80),
    ("AA_0", "NEW", 4),
    ("BB_0", "té`.", 56),
    ("BB_0", "ON_THE_EDGE", 55),
    ("BB_0", "TIED_PRICE", 60),
    ("BB_1", "TIED_PRICE", 60),
]


def _generate_sales_row(rng: random.Random, store: str, item: str, offset: int) -> dict:
    date = FIRST_DAY + datetime.timedelta(offset)
    price = _maybe_replace(rng, rng.choice([1.5, 1.5, 2.25]), NON_FINITE)
    if item == "TIED_PRICE":
        price = (3.0, 4.0)[offset % 2] if store == "BB_0" else None
    sales = (
        0
        if item == "NEVER_SOLD" or 30 <= offset < 48
        else rng.randrange(6) + 9 * (date.weekday() > 4)
    )
    return {
        "date": date,
        "store_id": store,
        "item_id": item,
        "event_name_1": {3: "Feast, Day", 11: "feast, day", 17: "", 19: "No_event"}.get(
            offset % 23
        ),
        "month": date.month,
        "wday": (date.weekday() + 2) % 7 + 1,
        "weekday": date.strftime("%A"),
        "sell_price": rng.choice(NON_FINITE) if item == "NEVER_PRICED" else price,
        "sales": (
            _maybe_replace(rng, sales, [None, -2, 900], 0.03)
            if store == "AA_1"
            else sales
        ),
    }


def _generate_sales_history(rng: random.Random) -> list[dict]:
    rows = [
        _generate_sales_row(rng, store, item, offset)
        for store, item, num_days in SERIES
        for offset in range(HISTORY_DAYS - num_days, HISTORY_DAYS)
        if store != "aa_0" or offset % 7
    ]
    return _add_duplicates(rng, rows)


def _generate_forecast_input(rng: random.Random) -> list[dict]:
    rows = []
    for store, item, num_days in SERIES:
        for offset in range(HISTORY_DAYS - min(num_days, 15), HISTORY_DAYS + 8):
            row = _generate_sales_row(rng, store, item, offset)
            if offset >= HISTORY_DAYS:
                row |= {
                    "sales": rng.choice([None, 0, 777]),
                    "event_name_1": "Unseen" if offset % 4 == 0 else None,
                }
            if store != "aa_0" or offset not in (HISTORY_DAYS, HISTORY_DAYS + 3):
                rows.append(row)
    return _add_duplicates(rng, rows)


def _generate_restatements(rng: random.Random) -> list[dict]:
    keys = [("AA_0", "TEA_1", rng.choice([5, 60, 61, 121, 125])) for _ in range(14)]
    keys += [("aa_0", "TEA_1", 70), ("CC_0", "TEA_1", 9), ("AA_0", "NEW", 120)]
    rows = [
        _generate_sales_row(rng, *key)
        | {"sales": _maybe_replace(rng, rng.randrange(30), share=0.3)}
        for key in keys
    ]
    rows.append(
        _generate_sales_row(rng, "BB_0", "TIED_PRICE", 100) | {"sell_price": 4.0}
    )
    rows.append(
        _generate_sales_row(rng, "ZZ_9", "NEVER_PRICED", 100) | {"sell_price": 7.0}
    )
    base_time = datetime.datetime(2024, 1, 2, 12, tzinfo=datetime.UTC)
    for row, id_offset in zip(rows, rng.sample(range(1000), len(rows))):
        row |= {
            "restatement_id": BIG_ID + id_offset,
            "received_at": base_time + datetime.timedelta(hours=rng.randrange(2)),
        }
    return _add_duplicates(rng, rows)


def _generate_series_terms(rng: random.Random) -> list[dict]:
    features = [
        "const",
        "festive",
        "wday_1",
        "wday_7",
        "sales_lag_1",
        "sales_lag_1",
        "sales_lag_15",
        "sales_mean_4",
    ]
    features += [
        "sales_min_9",
        "sales_max_15",
        "sell_price_lag_7",
        "stock_out_3_lag_1",
        "sales",
        "wday_8",
        "Const",
    ]
    rows = [
        {
            "store_id": store,
            "item_id": item,
            "feature": feature,
            "weight": rng.uniform(-0.2, 0.4),
        }
        for store, item, _ in SERIES[:-3] + SERIES[-1:]
        for feature in features
    ]
    rows.append(
        {
            "store_id": "AA_0",
            "item_id": "TEA_1",
            "feature": "sales_lag_2",
            "weight": math.nan,
        }
    )
    rows.append(
        {
            "store_id": "BB_0",
            "item_id": "ON_THE_EDGE",
            "feature": "moon_phase",
            "weight": 2.0,
        }
    )
    rows.append(
        {"store_id": "XX_0", "item_id": "GONE", "feature": "const", "weight": 2.0}
    )
    return [row | {"term_id": i} for i, row in enumerate(rows)]


def _generate_loans(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(520):
        principal = rng.randrange(1, 80) * 500.0
        rating = rng.choice("ABCDEFG")
        is_default = rng.random() < 0.06 * "ABCDEFG".index(rating)
        rows.append(
            {
                "id_cliente": BIG_ID + (0 if i % 3 == 0 else rng.randrange(1, 300)),
                "id_prestamo": BIG_ID + i,
                "ingresos_verificados": _maybe_replace(
                    rng, rng.choice(["Verified", "verified"]), [None, "nan"]
                ),
                "vivienda": _maybe_replace(
                    rng, rng.choice(["RENT", "rent", "NONE", "None", "ANY"])
                ),
                "finalidad": rng.choice(
                    [
                        "car",
                        "car",
                        "wedding",
                        "renewable_energy",
                        "reneweable_energy",
                        *EDGE_CASE_STRINGS[:10],
                    ]
                ),
                "num_cuotas": rng.choice(["36 months", " 36 months", "60 months"]),
                "antiguedad_empleo": _maybe_replace(
                    rng, rng.choice(["< 1 year", "2 years", "10+ years", "seasonal"])
                ),
                "rating": _maybe_replace(rng, rating, [None, "H", "nan"]),
                "ingresos": _maybe_replace(
                    rng,
                    rng.randrange(20, 99) * 1e3,
                    [*NON_FINITE, 3e5, *([300000.5, 4e7] * (i % 3))],
                ),
                "dti": _maybe_replace(
                    rng, rng.uniform(0, 40), [*NON_FINITE, 999.0, -1.0]
                ),
                "num_lineas_credito": _maybe_replace(
                    rng, float(rng.randrange(9)), [-0.0]
                ),
                "porc_uso_revolving": _maybe_replace(rng, rng.uniform(0, 130)),
                "principal": _maybe_replace(rng, principal, [None, 0.0]),
                "tipo_interes": 5 + rng.random() + 3 * "ABCDEFG".index(rating),
                "imp_cuota": 0.1,
                "num_derogatorios": _maybe_replace(rng, 0.0, [None, 2.0], 0.3),
                "estado": _maybe_replace(
                    rng,
                    "Charged Off" if is_default else "Current",
                    [None, "Default", "default"],
                ),
                "imp_amortizado": principal * rng.choice([0, 0.25, 0.7, 1, 1.1]),
                "imp_recuperado": _maybe_replace(
                    rng, principal * rng.random() * is_default
                ),
                "empleo": rng.choice([None, *EDGE_CASE_STRINGS, f"job {i}"]),
                "descripcion": _maybe_replace(
                    rng,
                    None,
                    [
                        'a "quoted",\r\nbroken\rline\n',
                        " padded ",
                        "NA",
                        "\\",
                        '"',
                        "#1",
                    ],
                    0.3,
                ),
                "num_meses_desde_ult_retraso": rng.choice(NON_FINITE),
                "porc_tarjetas_75p": 50.0 if i == 7 else None,
                "num_hipotecas": 1e9 if i == 8 else float(rng.randrange(3)),
                "num_cancelaciones_12meses": rng.choice([0.0, -0.0]),
            }
        )
    income_outliers = [row for row in rows if row["ingresos"] == 4e7]
    rows += [
        row | {"id_cliente": BIG_ID + 300}
        for row in rng.sample(rows[20:], 20) + income_outliers
    ]
    rows += [
        row | {"id_prestamo": i, "id_cliente": BIG_ID + 300, "ingresos": 5e4}
        for i, row in enumerate(rows[:3])
    ]
    rows += [row | {"id_prestamo": 100 + i} for i, row in enumerate(rows[:9])]
    return _add_duplicates(rng, rows)


def _generate_applications(rng: random.Random) -> list[dict]:
    base_time = datetime.datetime(2023, 11, 5, tzinfo=datetime.UTC)
    rows = [
        {
            "application_id": BIG_ID + i,
            "submitted_at": base_time
            + datetime.timedelta(
                hours=rng.randrange(30), microseconds=rng.choice([0, -1, 9e8])
            ),
            "principal": _maybe_replace(
                rng,
                rng.uniform(500, 50000),
                [*NON_FINITE, 500.0, 50000.0, 499.99, 1e300],
                0.3,
            ),
            "finalidad": rng.choice(
                ["car", "car", "other", "vacation", "Car", "wedding", "a.b", None]
            ),
            "num_cuotas": _maybe_replace(
                rng,
                rng.choice(["36 months", "60 months"]),
                [None, " 36 months", "48 months"],
            ),
            "ingresos": _maybe_replace(
                rng, rng.uniform(2e4, 3e5), [*NON_FINITE, 2e4, 3e5, -5.0], 0.3
            ),
        }
        for i in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_model_terms(rng: random.Random) -> list[dict]:
    fields_by_model = {
        "lead": (
            "fuente",
            "ocupacion",
            "visitas_total",
            "tiempo_en_site_total",
            "paginas_vistas_visita",
        ),
        "pd": ("finalidad", "rating", "dti", "tipo_interes", "imp_amortizado"),
        "ead": (
            "finalidad",
            "vivienda",
            "num_lineas_credito",
            "tipo_interes",
            "imp_recuperado",
        ),
        "lgd": ("finalidad", "rating", "dti", "porc_uso_revolving", "estado"),
        "retired": ("fuente", "rating", "dti", "visitas_total", "id"),
    }
    terms = []
    for model, (
        string_col,
        other_string_col,
        numeric_col,
        other_numeric_col,
        disallowed_col,
    ) in fields_by_model.items():
        terms += [
            (model, "equals", string_col, category, None, None)
            for category in ["Google", "car", "car", None, *EDGE_CASE_STRINGS]
        ]
        terms += [
            (model, "above", numeric_col, None, threshold, None)
            for threshold in (0.0, 3.0, 3.0, 7.5, 50.0, None, -math.inf)
        ]
        terms += [
            (model, "const", None, None, None, None),
            (model, "const", disallowed_col, None, None, None),
            (model, "missing", other_string_col, None, None, None),
            (model, "missing", other_numeric_col, None, None, None),
            (model, "missing", None, None, None, None),
            (model, "missing", disallowed_col, None, None, None),
            (model, "scaled", other_numeric_col, None, 900.0, 2.0),
            (model, "scaled", "num_derogatorios", None, 4.0, 4.0),
            (model, "scaled", "score_perfil", None, 1.0, 1.0),
            (model, "scaled", numeric_col, None, 1.0, math.nan),
            (model, "scaled", string_col, None, 0.0, 1.0),
            (model, "above", string_col, None, 0.0, None),
            (model, "above", disallowed_col, None, 0.0, None),
            (model, "above", numeric_col.upper(), None, 0.0, None),
            (model, "equals", numeric_col, "3", 3.0, None),
            (model, "squared", numeric_col, None, 0.0, 1.0),
        ]
    columns = ("model_name", "kind", "field_name", "category", "lo", "hi")
    rows = [dict(zip(columns, term), weight=rng.uniform(-0.3, 0.5)) for term in terms]
    rows.append({"model_name": "lead", "kind": "const", "weight": math.inf})
    return [row | {"term_id": i} for i, row in enumerate(rows)]


EDGE_CASE_CSV_FIELDS = [
    "",
    "NA",
    '"NA"',
    "None",
    "NONE",
    " 1",
    "1 ",
    "1\n",
    "+4.0",
    "4.5",
    "1e2",
    "25E-1",
    "250e-1",
    ".5",
    "5.",
    ".",
    "-0",
    "0e999",
    "1e-999",
    "1e999",
    "1,5",
    '"1,5"',
    '"7"',
    "0x1F",
    "1d",
    "1_0",
    "inf",
    "Infinity",
    "٣",
    "2147483648",
    "9223372036854775807",
    "9223372036854775807.0",
    "9223372036854775808",
    "-9223372036854775808.00",
    "1.00000000000000000000000000000000000000000001",
    "2023-02-29",
    "2024-02-29",
    "2023-1-05",
    "0000-01-01",
    "1500-03-01",
    "2023-01-05 ",
    '"open',
    '"closed"late',
    'mid"dle',
    '"a""b"',
    '""',
    '"""',
    '"two\nlines; and, more"',
    "back\\",
    '"' + 'long ""text"" ' * 3000 + '"',
]


def _records(
    rng: random.Random, leads: list[dict], history: list[dict], loans: list[dict]
) -> list[dict]:
    def format_csv_field(value) -> str:
        if value is None or isinstance(value, float) and not math.isfinite(value):
            return ""
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str) and not value.isalnum()
            else str(value)
        )

    layouts = [
        ("leads", ";", schemas.LEADS, leads),
        ("leads_validation", ",", schemas.LEADS, leads),
        ("sales_work", ",", schemas.DAILY_SALES, history),
        ("sales_production", ";", schemas.DAILY_SALES, history),
        ("loans", ",", schemas.LOANS, loans),
        ("loans_validation", ",", schemas.LOANS, loans),
        ("unknown", ",", schemas.LOANS, loans),
    ]
    records = []
    for layout, separator, table, rows in layouts:
        dtypes = list(table.columns.values())
        bodies = [
            separator.join(table.columns),
            "",
            separator * (len(dtypes) - 1),
            separator * len(dtypes),
        ]
        bodies.append(separator * (len(dtypes) + 3))
        for edge_case in EDGE_CASE_CSV_FIELDS:
            for column_index in sorted({*map(dtypes.index, dtypes), len(dtypes) - 1}):
                row = rng.choice(rows)
                fields = [format_csv_field(row[name]) for name in table.columns]
                fields[column_index] = edge_case
                row_number = (
                    [rng.choice(["0", "", "junk"])]
                    if layout == "loans_validation"
                    else []
                )
                bodies.append(separator.join(row_number + fields))
        bodies.append(bodies[-9])
        records += [
            {
                "layout": layout,
                "file_name": f"{layout}.csv",
                "record_no": i,
                "body": body,
            }
            for i, body in enumerate(bodies)
        ]
    return [record | {"record_id": i} for i, record in enumerate(records)]
