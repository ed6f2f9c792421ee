"""SQL expressions for strict parsing of delimited text. Unparseable input evaluates to null."""

import re
from collections.abc import Sequence

from tallycast.functions.numeric import finite
from tallycast.functions.sql import let, literal

# Case-sensitive missing-value tokens found in spreadsheet and dataframe exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

_OPEN_QUOTE_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_DECIMAL_PATTERN = literal(
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]++\z")
_ZERO_PATTERN = literal(r"\A[+-]?[0.]++(?:[eE]|\z)")
_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def split_fields(record: str, separator: str) -> str:
    """Split a record into unquoted fields. Return null if a quote is unclosed or text follows a closing quote.

    A quote is only treated as an opening quote at the start of a field. The patterns use possessive quantifiers,
    so matching is linear in the record length.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f'{_OPEN_QUOTE_PATTERN}"|(?!")[^{escaped_sep}]*+'
    terminated = f"concat({record}, {literal(separator)})"
    record_pattern = literal(rf"\A(?:(?:{field_pattern}){escaped_sep})++\z")
    fields = f"regexp_extract_all({terminated}, {literal(f'({field_pattern}){escaped_sep}')}, 1)"
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, {literal(escaped_sep)}, -1)
        WHEN {terminated} RLIKE {record_pattern} THEN transform({fields}, f -> {unquoted}) END"""


def ends_in_quotes(line: str, separator: str, starts_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field. Trailing text after a closing quote never opens a new one."""
    escaped_sep = re.escape(separator)
    unclosed_pattern = literal(
        rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{_OPEN_QUOTE_PATTERN}\z'
    )
    normalized_line = f"""concat('"', {line})""" if starts_in_quotes else line
    return f"""IF(contains({line}, '"'), {normalized_line} RLIKE {unclosed_pattern}, {starts_in_quotes})"""


def infer_type_index(text: str) -> str:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the text as written, or null for null input."""
    return f"""CASE WHEN {text} RLIKE {_INTEGER_PATTERN} AND try_cast({text} AS bigint) IS NOT NULL THEN 0
        WHEN {strict_cast(text, "double")} IS NOT NULL THEN 1 WHEN {text} IS NOT NULL THEN 2 END"""


def nullify_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null."""
    return (
        f"IF({text} IN ({', '.join(map(literal, tokens))}), NULL, {text})"
        if tokens
        else text
    )


def strict_cast(text: str, data_type: str) -> str:
    """Cast text to string, date, double, int or bigint without a plain cast's trimming, rounding or lenient parsing."""
    match data_type:
        case "string":
            return text
        case "date":
            return f"IF({text} RLIKE {_DATE_PATTERN}, try_cast({text} AS date), NULL)"
        case "double":
            return f"IF({text} RLIKE {_DECIMAL_PATTERN}, {finite(f'double({text})')}, NULL)"
        case "int" | "bigint":
            return f"try_cast({_parse_integer(text)} AS {data_type})"
    raise ValueError(f"cannot read text as {data_type}")


def _parse_integer(text: str) -> str:
    """Parse text as a bigint, accepting decimals such as 4.0 or 1e3 if rounding preserves their significant digits."""
    significant_digits = (
        f"trim(BOTH '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', ''))"
    )
    exact_integer = f"IF({significant_digits} = trim(BOTH '-0' FROM string(nearest)), try_cast(nearest AS bigint), NULL)"
    return f"""CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS bigint)
        WHEN {text} NOT RLIKE {_DECIMAL_PATTERN} THEN NULL
        WHEN {text} RLIKE {_ZERO_PATTERN} THEN 0L
        WHEN abs(double({text})) BETWEEN 1 AND 1e19
        THEN {let("nearest", f"try_cast({text} AS decimal(38, 0))", exact_integer)} END"""
