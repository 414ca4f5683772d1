"""Column builders shared by the operators: code parsing, rounding, ratios and dates."""

from cellscope.functions.codes import (
    BLANK as BLANK_PATTERN,
    WHOLE_NUMBER as WHOLE_NUMBER_PATTERN,
    blank_to_null,
    code_int,
    is_blank,
    is_present,
    row_digest,
)
from cellscope.functions.numeric import (
    ratio,
    round_half_up,
    pct_points,
    share_pct,
    mean_of,
)
from cellscope.functions.dates import (
    age_years,
    arrival_hour,
    birth_date,
    release_timestamp,
    text_date,
    text_timestamp,
    utc_date,
    utc_hour,
    micros_between,
    whole_hours_between,
)

__all__ = [
    "BLANK_PATTERN",
    "WHOLE_NUMBER_PATTERN",
    "code_int",
    "is_blank",
    "is_present",
    "blank_to_null",
    "ratio",
    "round_half_up",
    "pct_points",
    "share_pct",
    "mean_of",
    "age_years",
    "arrival_hour",
    "birth_date",
    "text_date",
    "text_timestamp",
    "release_timestamp",
    "row_digest",
    "utc_date",
    "utc_hour",
    "micros_between",
    "whole_hours_between",
]
