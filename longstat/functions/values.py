"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The typing rule for observation values: an optional sign, digits, optionally a
# point and digits, optionally e or E with a signed integer, and nothing else.
# ``\z`` anchors at the very end (``$`` would accept a trailing line break).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A plain year: one or more ASCII digits and nothing else.
YEAR_PATTERN = r"^[0-9]+\z"

# Observation flag codes decoded into Silver booleans (exact, case-sensitive).
FLAG_ESTIMATED = "e"
FLAG_IMPUTED = "i"
FLAG_LOW_RELIABILITY = "u"
FLAG_PROVISIONAL = "p"

# Fixed note for anomalous rows without a curated cause.
UNDIAGNOSED_NOTE = (
    "Rate exceeds 100% or shows a large year-over-year swing; not independently investigated."
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c) -> Column:
    """True when the text follows the number rule; NULL for NULL text."""
    return _col(c).rlike(NUMBER_PATTERN)


def typed_value(c) -> Column:
    """The text as a double under the number rule, else NULL (':' , '1,5', 'NaN', ' 12 ')."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double"))


def strict_year(c, what: str = "TIME_PERIOD") -> Column:
    """The period as a bigint; a period that is not an integer fails the job.

    ``try_cast`` plus ``raise_error`` makes the failure independent of the
    session's ANSI setting.
    """
    c = _col(c)
    parsed = c.try_cast("bigint")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c))
                  ).otherwise(parsed).cast("bigint")


def flag_is(c, code: str) -> Column:
    """Never-NULL test that the flag equals ``code`` exactly."""
    return F.coalesce(_col(c) == F.lit(code), F.lit(False))


def format_pct(c) -> Column:
    """Rate as text with one decimal and '%', 'n/a' when NULL.

    ``format_number`` with a pattern rounds the double's exact binary value,
    ties to even, with no grouping separators (84.25 -> '84.2%').
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.concat(F.call_function("format_number", c, F.lit("0.0")), F.lit("%")))


def flow_id(c) -> Column:
    """Text between the first ':' and the next '(' of a dataflow reference."""
    c = _col(c)
    return F.when(c.contains(":"), F.regexp_extract(c, r"^[^:]*:([^(]*)", 1))


def is_blank(c) -> Column:
    """NULL, empty or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*\z")
