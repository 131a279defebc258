"""Alert rule checks: compare a window average with a threshold, exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operators an alert rule may use.
RULE_OPERATORS = (">=", "<=", ">", "<")


def threshold_check(operator: Column, value: Column, threshold: Column) -> Column:
    """``value <operator> threshold`` with no tolerance; NaN never fires.

    Returns a definite Boolean (NULL inputs or an unknown operator give false).
    """
    numbers = ~F.isnan(value) & ~F.isnan(threshold)
    cmp = (
        F.when(operator == ">=", value >= threshold)
        .when(operator == "<=", value <= threshold)
        .when(operator == ">", value > threshold)
        .when(operator == "<", value < threshold)
    )
    return F.coalesce(numbers & cmp, F.lit(False))
