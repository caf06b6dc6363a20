"""Column expressions used by the table operators; all run JVM-side inside whole-stage codegen."""

from casework.functions.dates import (
    calendar_day_duration,
    completion_hundredths,
    date_series,
    decode_weekday,
    derived_closed_date,
    elapsed_seconds,
    hundredths_to_days,
    month_name,
    open_age_days,
    period_start,
    quarter_label,
    round_half_away,
    wall_clock_micros,
    week_start,
    weekday_name,
)
from casework.functions.text import title_case_letters, title_case_words

__all__ = [
    "calendar_day_duration",
    "completion_hundredths",
    "date_series",
    "decode_weekday",
    "derived_closed_date",
    "elapsed_seconds",
    "hundredths_to_days",
    "month_name",
    "open_age_days",
    "period_start",
    "quarter_label",
    "round_half_away",
    "wall_clock_micros",
    "week_start",
    "weekday_name",
    "title_case_letters",
    "title_case_words",
]
