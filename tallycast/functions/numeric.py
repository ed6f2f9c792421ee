"""Numeric SQL expressions shared by the leads, sales and loans pipelines."""

from collections.abc import Sequence

from tallycast.functions.sql import literal, identifier_list

SCORE_DECIMALS = 8


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower, upper = literal(low), literal(high)
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def min_max_scale(value: str, low: float, high: float) -> str:
    """Scale the value from ``[low, high]`` to ``[0, 1]`` without clamping. A zero range uses a divisor of 1."""
    return f"(({value} - {literal(float(low))}) / {literal(float(high - low) or 1.0)})"


def sigmoid(value: str) -> str:
    """Convert log odds to a probability."""
    return f"(1D / (1D + exp(-({value}))))"


def round_half_even(value: str, decimals: int) -> str:
    """Scale, round half to even and scale back. Unlike ``bround``, this operates on the binary value."""
    scale = literal(10.0**decimals)
    return f"(rint(({value}) * {scale}) / {scale})"


def uniform_draw(keys: Sequence[str], seed: int, purpose: str) -> str:
    """Hash the key columns to a pseudo-random number in [0, 1) that is deterministic across task retries.

    Different ``purpose`` values give independent draws, even with the same seed.
    """
    salt = literal(f"{purpose}:{seed}")
    return f"(shiftrightunsigned(xxhash64({salt}, {identifier_list(keys)}), 11) / {literal(2.0**53)})"
