"""Safe quoting of SQL identifiers and literals, plus general-purpose expression helpers."""

import datetime
import math
import re
from collections.abc import Iterable, Mapping, Sequence

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9 _.,:<>+/#()-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value) -> str:
    """Format a Python value as a SQL literal. Lists and tuples become arrays.

    Strings with special characters are hex-encoded, so values derived from the data are never interpreted
    as escape sequences or variable substitutions.
    """
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case str() if _PLAIN_TEXT_PATTERN.fullmatch(value):
            return f"'{value}'"
        case str():
            return f"string(X'{value.encode().hex()}')"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return array(map(literal, value))
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def double_array(values: Iterable[float]) -> str:
    """Build a constant array of one or more doubles. A single string parses much faster than many numeric literals."""
    return f"CAST(split('{' '.join(map(repr, map(float, values)))}', ' ') AS array<double>)"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of output column name to expression."""
    return [
        expr if expr in (name, quoted(name)) else f"{expr} AS {quoted(name)}"
        for name, expr in expressions.items()
    ]


def is_in(value: str, choices: Sequence) -> str:
    """Check whether the value is in ``choices``. A null value evaluates to null."""
    return f"array_contains({literal(list(choices))}, {value})"


def map_lookup(value: str, mapping: Mapping, default: str) -> str:
    """Look up the value in ``mapping``, falling back to the ``default`` expression."""
    if not mapping:
        return default
    entries = ", ".join(
        f"{literal(key)}, {literal(result)}" for key, result in mapping.items()
    )
    return f"coalesce(try_element_at(map({entries}), {value}), {default})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree to limit expression depth."""
    if len(terms) <= 2:
        return f"({' + '.join(terms) or '0D'})"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def row_hash(column_types: Mapping[str, str]) -> str:
    """Compute a SHA-256 hash of the columns (name to type), so wide rows can be compared without shuffling them."""
    fields = {
        name: f"{quoted(name)} + 0D" if data_type == "double" else quoted(name)
        for name, data_type in column_types.items()
    }
    return f"unhex(sha2(to_json(struct({', '.join(alias_expressions(fields))})), 256))"
