"""Column expressions: the scalar rules of every layer, all JVM-side."""

from latewatch.functions.delay import delay_category, delay_minutes, in_delay_range, is_delayed
from latewatch.functions.ids import normalize_route, trim_stop
from latewatch.functions.measures import count_where, hundredths, ratio_round2, rounded_mean, rounded_pct
from latewatch.functions.times import (
    epoch_micros,
    iso_text,
    ntz_text,
    parse_iso_time,
    parse_text_time,
    time_from_file_name,
    utc_date,
    utc_hour,
    utc_wall_clock,
)

__all__ = [
    "count_where",
    "delay_category",
    "delay_minutes",
    "epoch_micros",
    "hundredths",
    "in_delay_range",
    "is_delayed",
    "iso_text",
    "normalize_route",
    "ntz_text",
    "parse_iso_time",
    "parse_text_time",
    "ratio_round2",
    "rounded_mean",
    "rounded_pct",
    "time_from_file_name",
    "trim_stop",
    "utc_date",
    "utc_hour",
    "utc_wall_clock",
]
