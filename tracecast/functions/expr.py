"""Column expressions shared by the operators.

Everything here builds plain Spark ``Column`` objects, so the work stays inside
whole-stage code generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of characters other than space, tab, CR or LF.
TOKEN_PATTERN = r"[^ \t\r\n]+"
# The start of a line up to the end of its second token, if it has one.
FIRST_TWO_PATTERN = r"^[ \t\r\n]*[^ \t\r\n]+(?:[ \t\r\n]+[^ \t\r\n]+)?"
# A time token is a plain decimal number such as ``1.25``, ``3`` or ``13.``.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A size token is a plain integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MICROS_PER_SECOND = 1_000_000


def tokens(line: Column) -> Column:
    """Split a trace line on runs of white space, dropping leading and trailing blanks."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def first_two_tokens(line: Column) -> Column:
    """The first two of a line's :func:`tokens`, or the one or none that it has; what follows isn't split."""
    return tokens(F.regexp_extract(line, FIRST_TWO_PATTERN, 0))


def token(toks: Column, position: int) -> Column:
    """The 1-based ``position``-th token, or null when the line is shorter."""
    return F.get(toks, position - 1)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def seconds_to_micros(text: Column) -> Column:
    """Exact microseconds of a decimal seconds token; null unless it is a decimal number."""
    micros = (text.try_cast("decimal(24,6)") * F.lit(MICROS_PER_SECOND)).try_cast("bigint")
    return F.when(is_decimal(text), micros)


def node_of(addr: Column) -> Column:
    """Node part of a ``node.port`` address: the text before its first dot."""
    return F.substring_index(addr, ".", 1)


def second_of(t_us: Column) -> Column:
    """Whole second that holds a microsecond time (floor division)."""
    return F.floor(t_us / F.lit(MICROS_PER_SECOND)).cast("bigint")


def ratio(num: Column, den: Column, otherwise: float = 0.0) -> Column:
    """``num / den`` as a double, or ``otherwise`` when the denominator is not positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(otherwise))


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, computed in integers.

    Both arguments are non-negative integers.  The quotient is formed as
    ``(2 * num * 10^digits + den) div (2 * den)`` in 38-digit decimals, so no
    floating point error can move a value across a rounding boundary; only the
    final division by ``10^digits`` is done in double precision.  Null when
    ``den`` is zero.
    """
    scale = 10**digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = F.lit(2) * n * F.lit(scale) + d
    step = F.lit(2) * d
    # Subtracting the remainder makes the division exact, so the decimal
    # quotient is the integer floor without any rounding step.
    q = (scaled - F.pmod(scaled, step)) / step
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def count_when(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
