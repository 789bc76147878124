"""Numbers stored as text.

Every cell value is text.  Rules read numbers with ANSI-strict casts -- a value
that does not parse fails the job rather than being skipped -- and write
results back as canonical number text: no leading zeros, no plus sign, no
trailing zeros after the point and no trailing point, so ``'12.50'`` becomes
``'12.5'`` and ``'007'`` becomes ``'7'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# Operand type for value arithmetic: 18 digits, 6 after the point.
DECIMAL = DecimalType(18, 6)
QUOTIENT_SCALE = 6

# Text accepted as an integer or a decimal, after trimming surrounding spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_decimal(text: Column | str) -> Column:
    """Text to DECIMAL(18,6); NULL when it does not parse."""
    return _col(text).try_cast(DECIMAL)


def try_integer(text: Column | str) -> Column:
    """Text to BIGINT; NULL when it is not an integer."""
    return _col(text).try_cast(LongType())


def bad_decimal(text: Column | str) -> Column:
    """True for non-NULL text that is not a number."""
    t = _col(text)
    return t.isNotNull() & try_decimal(t).isNull()


def bad_integer(text: Column | str) -> Column:
    """True for non-NULL text that is not an integer."""
    t = _col(text)
    return t.isNotNull() & try_integer(t).isNull()


def strict_decimal(text: Column | str, what: str = "value") -> Column:
    """Text to DECIMAL(18,6), failing the job on text that is not a number.

    The failure is raised only where the expression is evaluated, so a guard
    around it (``when``) limits the check to the cells a rule really reads.
    """
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast(DECIMAL)).otherwise(
        F.coalesce(try_decimal(t),
                   F.raise_error(F.concat(F.lit(f"not a number in {what}: '"), t,
                                          F.lit("'"))).cast(DECIMAL)))


def strict_integer(text: Column | str, what: str = "value") -> Column:
    """Text to BIGINT, failing the job on text that is not an integer."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast(LongType())).otherwise(
        F.coalesce(try_integer(t),
                   F.raise_error(F.concat(F.lit(f"not an integer in {what}: '"), t,
                                          F.lit("'"))).cast(LongType())))


def canonical_text(number: Column | str) -> Column:
    """A decimal or integer as canonical number text.

    Trailing zeros after the point and a trailing point are removed, and a
    negative zero is written ``'0'``.
    """
    text = _col(number).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to 6 places.

    A zero denominator gives 0; a NULL operand gives NULL.
    """
    q = F.round(numerator.cast(DECIMAL) / denominator.cast(DECIMAL), QUOTIENT_SCALE)
    return F.when(denominator.isNull() | numerator.isNull(), F.lit(None)) \
        .when(denominator == 0, F.lit(0).cast(DECIMAL)) \
        .otherwise(q)


def floor_zero(number: Column) -> Column:
    """The larger of a number and zero (NULL stays NULL)."""
    return F.when(number.isNull(), number).otherwise(F.greatest(number, F.lit(0)))


def matches_integer_text(text: Column | str) -> Column:
    return F.regexp_like(F.trim(_col(text)), F.lit(INTEGER_TEXT))


def matches_decimal_text(text: Column | str) -> Column:
    return F.regexp_like(F.trim(_col(text)), F.lit(DECIMAL_TEXT))
