"""Column expressions that type raw cell text the way the archive's audit defines it.

All of them stay inside the JVM (regexes, ``try_cast``, ``when`` chains) so they
fuse into whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeaudit.schema import EPOCH_UNITS, MAX_UTC_MICROS, UNIT_RESOLUTION_US

# Optional sign then ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number with optional sign, fraction and exponent, or a signed infinity.
FLOAT_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
# Not-a-number literals, read as missing values rather than errors.
NAN_PATTERN = r"^(?i)[+-]?nan$"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing spaces (U+0020) from a cell."""
    return F.btrim(text, F.lit(" "))


def integer_error(text: Column) -> Column:
    """True when a cell is not an optional sign and digits, or overflows a long."""
    return integer_value(text).isNull()


def integer_value(text: Column) -> Column:
    """The cell as a long, null when it fails integer parsing."""
    s = strip_spaces(text)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def float_is_nan(text: Column) -> Column:
    return strip_spaces(text).rlike(NAN_PATTERN)


def float_error(text: Column) -> Column:
    """True when a cell is neither a number, an infinity nor a NaN literal (empty fails)."""
    s = strip_spaces(text)
    return F.coalesce(~(s.rlike(FLOAT_PATTERN) | s.rlike(NAN_PATTERN)), F.lit(True))


def float_value(text: Column) -> Column:
    """The cell as a double; NaN literals and failures are null."""
    s = strip_spaces(text)
    return F.when(s.rlike(FLOAT_PATTERN), s.try_cast("double"))


def epoch_unit(value: Column) -> Column:
    """Unit inferred from an integer time's magnitude; 'unknown' below 10^9, null if unparsed."""
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for unit, floor, _ in EPOCH_UNITS:
        expr = expr.when(value >= F.lit(floor), F.lit(unit))
    return expr.otherwise(F.lit("unknown"))


def epoch_us(value: Column) -> Column:
    """The time in microseconds by its inferred unit; null for unknown or unparsed."""
    expr = None
    for _, floor, factor in EPOCH_UNITS:
        scaled = value if factor == 1 else value * F.lit(factor)
        expr = F.when(value >= F.lit(floor), scaled) if expr is None else expr.when(value >= F.lit(floor), scaled)
    return expr


def unit_resolution_us(unit: Column) -> Column:
    """Tick length of a unit in microseconds (us 1, ms 1000, s 1000000)."""
    expr = None
    for name, res in UNIT_RESOLUTION_US.items():
        expr = F.when(unit == name, F.lit(res)) if expr is None else expr.when(unit == name, F.lit(res))
    return expr


def utc_timestamp(us: Column) -> Column:
    """A UTC instant from microseconds; null beyond the convertible range."""
    return F.when(us.between(-MAX_UTC_MICROS, MAX_UTC_MICROS), F.timestamp_micros(us))


def boolean_value(text: Column) -> Column:
    """'true' or 'false' in any case (after trimming spaces) as a boolean, else null."""
    s = F.lower(strip_spaces(text))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))

