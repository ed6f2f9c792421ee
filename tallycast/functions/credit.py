"""Credit risk expressions: probability of default (PD), exposure at default (EAD), loss given default (LGD)."""

from tallycast.functions.numeric import round_half_even
from tallycast.functions.sql import literal, is_in

# Loan statuses that count as a default.
DEFAULT_STATUSES = (
    "Charged Off",
    "Does not meet the credit policy. Status:Charged Off",
    "Default",
)


def default_flag(status: str) -> str:
    """Return 1 for a loan in default, otherwise 0."""
    return f"IF({is_in(status, DEFAULT_STATUSES)}, 1, 0)"


def exposure_at_default(outstanding: str, principal: str) -> str:
    """Return the outstanding fraction of the principal, or null if the principal is zero."""
    return f"try_divide({outstanding}, {principal})"


def loss_given_default(
    recovered: str, outstanding: str, when_repaid: float = 0.0
) -> str:
    """Return the unrecovered fraction of the outstanding balance, or ``when_repaid`` if the balance is zero."""
    return f"IF({outstanding} = 0, {literal(float(when_repaid))}, 1D - {recovered} / {outstanding})"


def expected_loss(principal: str, pd: str, ead: str, lgd: str) -> str:
    """Return the expected loss amount, rounded to two decimal places."""
    return round_half_even(f"{pd} * {principal} * {ead} * {lgd}", 2)


def quote_metrics(
    principal: str, pd: str, ead: str, lgd: str, commission_multiple: int
) -> dict[str, str]:
    """Return the integer metrics for a quote: PD, EAD and LGD percentages, expected loss and commission."""
    loss = f"bigint({principal} * {pd} * {ead} * {lgd})"
    return {
        "kpi_pd": f"bigint(100 * {pd})",
        "kpi_ead": f"bigint(100 * {ead})",
        "kpi_lgd": f"bigint(100 * {lgd})",
        "kpi_el": loss,
        "commission": f"{commission_multiple} * {loss}",
    }
