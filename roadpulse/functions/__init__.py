"""Column expressions shared by the operators: all built-in Spark functions,
so they stay inside whole-stage code generation."""

from roadpulse.functions.arrays import (
    array_maximum,
    array_mean,
    array_minimum,
    contains_value,
    join_values,
)
from roadpulse.functions.text import (
    as_col,
    attribute,
    attribute_map,
    is_blank,
    is_present,
    pad_left,
    pad_single,
    set_attribute,
    split_list,
    strict_int,
    trim_one_comma,
    valid_pairs,
)
from roadpulse.functions.times import (
    day_key,
    event_time,
    hour_key,
    is_valid_event_time,
    minute_key,
    parse_day_key,
    parse_minute_key,
    previous_minute,
    range5,
    second_key,
    whole_seconds_between,
)

__all__ = [
    "array_maximum",
    "array_mean",
    "array_minimum",
    "as_col",
    "attribute",
    "attribute_map",
    "contains_value",
    "day_key",
    "event_time",
    "hour_key",
    "is_blank",
    "is_present",
    "is_valid_event_time",
    "join_values",
    "minute_key",
    "pad_left",
    "pad_single",
    "parse_day_key",
    "parse_minute_key",
    "previous_minute",
    "range5",
    "second_key",
    "set_attribute",
    "split_list",
    "strict_int",
    "trim_one_comma",
    "valid_pairs",
    "whole_seconds_between",
]
