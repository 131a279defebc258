"""Filter conditions as Spark Columns.

A filter keeps a metric when its condition holds. Value conditions compare the
metric's ``value`` with an operand ``x`` in doubles, with a tolerant equality:
``==`` means ``|value - x| <= 0.001``; ``<=`` and ``>=`` add that equality to the
strict comparison and ``!=`` negates it. JVM semantics are kept for NaN: a NaN on
either side makes every comparison false, so only ``!=`` holds. (Spark orders
NaN above every number, so each comparison carries an explicit NaN guard.)

``AFTER`` compares the UTC time of day of ``ts``, cut to whole milliseconds,
strictly with a clock time; the date is ignored, so it resets at midnight.

All builders return Columns that are NULL when an input is NULL (three-valued
logic); callers that need a verdict use ``coalesce(cond, False)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 0.001

# Operators of VALUE filters, and the single operator of TIMESTAMP filters.
VALUE_OPERATORS = (">", "<", "==", "<=", ">=", "!=")
TIME_OPERATOR = "AFTER"

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(x: Column | float) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x)).cast("double")


def _both_numbers(v: Column, x: Column) -> Column:
    return ~F.isnan(v) & ~F.isnan(x)


def value_gt(x: Column | float, value: Column | str = "value") -> Column:
    v, x = _col(value), _num(x)
    return _both_numbers(v, x) & (v > x)


def value_lt(x: Column | float, value: Column | str = "value") -> Column:
    v, x = _col(value), _num(x)
    return _both_numbers(v, x) & (v < x)


def value_eq(
    x: Column | float, value: Column | str = "value", tolerance: float = TOLERANCE
) -> Column:
    v, x = _col(value), _num(x)
    return _both_numbers(v, x) & (F.abs(x - v) <= F.lit(tolerance))


def value_le(x: Column | float, value: Column | str = "value", tolerance: float = TOLERANCE) -> Column:
    return value_lt(x, value) | value_eq(x, value, tolerance)


def value_ge(x: Column | float, value: Column | str = "value", tolerance: float = TOLERANCE) -> Column:
    return value_gt(x, value) | value_eq(x, value, tolerance)


def value_ne(x: Column | float, value: Column | str = "value", tolerance: float = TOLERANCE) -> Column:
    return ~value_eq(x, value, tolerance)


_VALUE_BUILDERS: dict[str, Callable[..., Column]] = {
    ">": value_gt,
    "<": value_lt,
    "==": value_eq,
    "<=": value_le,
    ">=": value_ge,
    "!=": value_ne,
}


def value_condition(operator: str, x: float, value: Column | str = "value") -> Column:
    """The value condition ``value <operator> x`` for a fixed operator.

    For a numeric operand the tolerant forms also carry the plain range they
    imply, widened so that rounding cannot drop an edge value (``value >= x -
    0.002`` for ``>=``, for example). It changes no
    result, but a plain comparison reaches the parquet scan, where row groups
    whose statistics rule it out are skipped.
    """
    if operator not in _VALUE_BUILDERS:
        raise ValueError(f"unknown value operator {operator!r}; expected one of {VALUE_OPERATORS}")
    cond = _VALUE_BUILDERS[operator](x, value)
    if x != x:
        return cond
    v = _col(value)
    if operator in (">=", "=="):
        cond = (v >= F.lit(float(x) - 2 * TOLERANCE)) & cond
    if operator in ("<=", "=="):
        cond = (v <= F.lit(float(x) + 2 * TOLERANCE)) & cond
    return cond


def time_of_day_ms(ts: Column | str = "ts") -> Column:
    """Milliseconds since UTC midnight of ``ts``, truncated (not rounded)."""
    micros = F.unix_micros(_col(ts))
    millis = ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")
    return F.pmod(millis, F.lit(MS_PER_DAY))


def clock_ms(clock: str) -> int:
    """``h:mm:ss`` or ``hh:mm:ss`` (hour 0-23) as milliseconds of the day."""
    parts = clock.split(":")
    if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[1]) != 2 or len(parts[2]) != 2:
        raise ValueError(f"not a clock time h:mm:ss: {clock!r}")
    h, m, s = (int(p) for p in parts)
    if not (0 <= h <= 23 and 0 <= m <= 59 and 0 <= s <= 59) or len(parts[0]) > 2:
        raise ValueError(f"not a clock time h:mm:ss: {clock!r}")
    return ((h * 60 + m) * 60 + s) * 1000


def time_of_day_after(cutoff_ms: Column | int | str, ts: Column | str = "ts") -> Column:
    """``AFTER``: the time of day of ``ts`` is strictly later than the cutoff.

    ``cutoff_ms`` is milliseconds of the day, or a clock string ``h:mm:ss``.
    """
    if isinstance(cutoff_ms, str):
        cutoff_ms = clock_ms(cutoff_ms)
    cut = cutoff_ms if isinstance(cutoff_ms, Column) else F.lit(int(cutoff_ms))
    return time_of_day_ms(ts) > cut


def condition_and(a: Column, b: Column) -> Column:
    return a & b


def condition_or(a: Column, b: Column) -> Column:
    return a | b


def condition_not(a: Column) -> Column:
    return ~a


def custom_condition(fn: Callable[..., Column], *cols: str) -> Column:
    """Wrap any function of metric columns returning a Boolean Column.

    ``fn`` may build a Column from built-ins (kept in the JVM) or be a
    ``pandas_udf`` returning booleans, for logic Spark cannot express.
    """
    return fn(*[F.col(c) for c in cols]) if cols else fn()


def filter_holds(
    kind: Column,
    operator: Column,
    operand: Column,
    cutoff_ms: Column,
    value: Column | str = "value",
    ts: Column | str = "ts",
) -> Column:
    """Whether a typed filter descriptor holds for a metric, as a Column.

    ``kind`` is VALUE or TIMESTAMP, ``operand`` the numeric operand of a value
    filter, ``cutoff_ms`` the parsed clock time of a time filter. The result is
    a definite Boolean: a NULL input makes the filter fail.
    """
    v = _col(value)
    cond = (
        F.when(kind == "TIMESTAMP", time_of_day_after(cutoff_ms, ts))
        .when(operator == ">", value_gt(operand, v))
        .when(operator == "<", value_lt(operand, v))
        .when(operator == "==", value_eq(operand, v))
        .when(operator == "<=", value_le(operand, v))
        .when(operator == ">=", value_ge(operand, v))
        .when(operator == "!=", value_ne(operand, v))
    )
    return F.coalesce(cond, F.lit(False))
