"""Decimal rounding of measures, as every output of the library applies it.

Values are rounded from their exact binary value to the nearest multiple of
10^-n, exact ties to even, which is what Python's ``round`` does and what
weather networks receive (2.675 -> 2.67, 0.125 -> 0.12, 0.375 -> 0.38).
Spark's ``round``/``bround`` first turn the double into its shortest decimal
text (2.675 stays 2.675 and rounds up), so they disagree on many inputs.
Java's ``DecimalFormat``, behind ``format_number`` with a pattern, rounds the
exact binary value half-even, so we go through it and parse the text back.
It stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, decimals: int) -> Column:
    """Round ``x`` to ``decimals`` places from its exact binary value, ties to even.

    NULL, NaN and infinity give NULL; negative zero becomes 0.0. ``x`` is
    referenced once, so nested formulas do not multiply the expression tree:
    infinity formats as a symbol that fails the parse, NaN parses back as NaN
    and ``nanvl`` turns it into NULL.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    text = F.call_function("format_number", x.cast("double"), F.lit(pattern))
    parsed = text.try_cast("double")
    return F.nanvl(parsed, F.lit(None).cast("double")) + F.lit(0.0)


def round_measure(x: Column, decimals: int) -> Column:
    """``round_half_even`` for a stored measure, several times as fast.

    Away from the middle between two steps, the nearest step is plain
    arithmetic; only what lies near a tie, or is too large to have such
    decimals, goes through text. ``x`` is referenced several times, so it
    should be a column and no long formula.
    """
    x, scale = x.cast("double"), F.lit(10.0**decimals)
    steps = F.rint(x * scale)
    plain = (F.abs(x * scale - steps) < 0.499) & (F.abs(steps) < 1e12)
    return F.when(plain, steps / scale + F.lit(0.0)).otherwise(round_half_even(x, decimals))


def r0(x: Column) -> Column:
    """Whole number, kept as a double."""
    return round_half_even(x, 0)


def r2(x: Column) -> Column:
    """Two decimals, the precision of most published measures."""
    return round_half_even(x, 2)


def r4(x: Column) -> Column:
    """Four decimals, the precision kept for wind speeds."""
    return round_half_even(x, 4)
