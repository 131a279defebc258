"""Column builders: filter conditions, rule checks, keys and time helpers."""

from rulestream.functions.conditions import (
    TOLERANCE,
    VALUE_OPERATORS,
    condition_and,
    condition_not,
    condition_or,
    custom_condition,
    filter_holds,
    time_of_day_after,
    time_of_day_ms,
    value_condition,
    value_eq,
    value_ge,
    value_gt,
    value_le,
    value_lt,
    value_ne,
)
from rulestream.functions.checks import RULE_OPERATORS, threshold_check
from rulestream.functions.timecols import day_of, window_end, window_start
from rulestream.functions.keys import alert_key

__all__ = [
    "TOLERANCE",
    "VALUE_OPERATORS",
    "RULE_OPERATORS",
    "condition_and",
    "condition_not",
    "condition_or",
    "custom_condition",
    "filter_holds",
    "time_of_day_after",
    "time_of_day_ms",
    "value_condition",
    "value_eq",
    "value_ge",
    "value_gt",
    "value_le",
    "value_lt",
    "value_ne",
    "threshold_check",
    "day_of",
    "window_end",
    "window_start",
    "alert_key",
]
