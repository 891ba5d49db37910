"""Column expressions for owner classes, measures and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owner classes of the ownership reports and the name fragment that marks the
# state company.
STATE_CLASS = "PEMEX"
PRIVATE_CLASS = "Private company"
STATE_NEEDLE = "pemex"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def owner_class(
    company: Column | str,
    needle: str = STATE_NEEDLE,
    match: str = STATE_CLASS,
    other: str = PRIVATE_CLASS,
) -> Column:
    """``match`` when the company name, lower-cased and trimmed, contains
    ``needle``; ``other`` otherwise, a NULL name included. The test is a plain
    case-insensitive substring test, so accents matter."""
    return F.when(F.lower(F.trim(_col(company))).contains(needle), F.lit(match)).otherwise(F.lit(other))


def is_state(company: Column | str, needle: str = STATE_NEEDLE) -> Column:
    """True when the company name contains ``needle`` in any case; NULL name
    gives false."""
    return F.coalesce(F.lower(F.trim(_col(company))).contains(needle), F.lit(False))


def positive_measure(c: Column | str) -> Column:
    """True for a value that is not NULL, not NaN and above zero (Spark orders
    NaN above every number, so ``> 0`` alone lets it through)."""
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def round_total(c: Column | str, scale: int = 2) -> Column:
    """Round halves away from zero (``F.round``, never banker's rounding)."""
    return F.round(_col(c), scale)


def year_label(d: Column | str) -> Column:
    """Calendar year of a date or timestamp as 4-digit text; NULL stays NULL."""
    return F.date_format(_col(d).cast("date"), "yyyy")


def weighted(measure: Column | str, weight: Column | str) -> Column:
    """Measure times stake; a NULL weight marks an unowned row, which keeps the
    whole measure."""
    return _col(measure) * F.coalesce(_col(weight), F.lit(1.0))


def share_pct(part: Column, total: Column, scale: int | None = None) -> Column:
    """``100 * part / total``; NULL when either is NULL or ``total`` is zero."""
    out = F.when(total != 0, F.lit(100.0) * part / total)
    return out if scale is None else F.round(out, scale)
