"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from roadwatch.functions.eventtime import event_timestamp, time_chunk
from roadwatch.functions.integers import int_difference
from roadwatch.functions.parsing import GOOD_LINE_PATTERN, is_good_line, report_fields
from roadwatch.functions.speed import round_speed, traversal_mph

__all__ = [
    "GOOD_LINE_PATTERN",
    "event_timestamp",
    "int_difference",
    "is_good_line",
    "report_fields",
    "round_speed",
    "time_chunk",
    "traversal_mph",
]
