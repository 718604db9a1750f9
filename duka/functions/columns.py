"""Cell-level cleaning expressions for raw sale text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duka.schema import BAND_EDGES, BAND_LABELS, MONEY, NA_TOKENS

# A number is an optional sign, digits, then optionally a point and more digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The one accepted sale-time layout.
SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Money of this size or more does not fit the warehouse's decimal(12,2).
MONEY_LIMIT = 10**10


def na_to_null(c: Column, tokens: list[str] = NA_TOKENS) -> Column:
    """NULL when the cell equals a missing-value token exactly, else the cell unchanged."""
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def is_number(c: Column) -> Column:
    """True when the text is a plain decimal number; NULL for NULL input."""
    return c.rlike(NUMBER_PATTERN)


def parse_sale_time(c: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into TIMESTAMP_NTZ, NULL when the text is not a real time.

    The layout is checked by pattern, then the text is cast to TIMESTAMP_NTZ, which checks
    the calendar (Feb 30, month 0 and hour 24 give NULL) and never depends on the session
    time zone.
    """
    return F.when(c.rlike(SALE_TIME_PATTERN), c).try_cast("timestamp_ntz")


def round_money(c: Column) -> Column:
    """Round a numeric text to cents: x*100 rounded half-to-even in double, then /100.

    The result stays DOUBLE; cast it to decimal(12,2) once it is known to fit.
    """
    return F.rint(c.cast("double") * F.lit(100.0)) / F.lit(100.0)


def money_overflows(rounded: Column) -> Column:
    """True when a rounded money value reaches 10^10 in size."""
    return F.abs(rounded) >= F.lit(float(MONEY_LIMIT))


def to_money(rounded: Column) -> Column:
    """Cast an already rounded double to decimal(12,2)."""
    return rounded.try_cast(MONEY)


def revenue_band(amount: Column, edges: list[float] = BAND_EDGES, labels: list[str] = BAND_LABELS) -> Column:
    """Right-closed bins: (e0, e1] -> labels[0], ..., above the last edge -> labels[-1].

    Amounts at or below the first edge, and NULL amounts, get no band (NULL).
    """
    expr = None
    for i, label in enumerate(labels):
        lower = edges[i]
        cond = amount > F.lit(lower)
        if i + 1 < len(edges):
            cond = cond & (amount <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def customer_key(phone: Column) -> Column:
    """A customer is the phone text with one trailing '.0' removed (a float-typed load)."""
    return F.regexp_replace(phone, r"\.0\z", "")
