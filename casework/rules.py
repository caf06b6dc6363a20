"""Cleaning and collapse rules, with the two presets the pipeline supports.

``ELAPSED`` is the current rule set: durations in elapsed hundredths of a day,
one coordinate is enough, rows without an area are dropped, weeks start on
Monday.  ``CALENDAR_DAY`` is the older rule set used for full rebuilds:
durations count midnights crossed, both coordinates are required, rows without
an area stay, addresses are title-cased and weeks start on Sunday.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rules:
    duration: str = "elapsed"  # "elapsed" hundredths of a day, or "calendar_day" midnights crossed
    coordinates: str = "any"  # "any": one coordinate is enough; "all": both needed, NaN counts as missing
    require_area: bool = True
    title_case_address: bool = False
    null_keys_form_groups: bool = True  # False: a row with a null collapse-key column is dropped
    open_survivor: str = "row"  # "row": one whole row; "first_non_null": address and area filled per column
    week_start: str = "monday"  # or "sunday"
    month_name: str = "short"  # "short" ('Mar') or "full" ('March')
    calendar_span: str = "history"  # "history": earliest history date to latest raw date; "raw": raw span only
    area_join: str = "inner"  # "inner": areas in both files; "left": every named area
    area_title_case: str = "words"  # "words": after blanks and punctuation; "letters": after any non-letter
    excluded_types: tuple[str, ...] = ("Aircraft Noise Complaint",)
    allowed_statuses: tuple[str, ...] = ("Open", "Completed")

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


ELAPSED = Rules()

CALENDAR_DAY = Rules(
    duration="calendar_day",
    coordinates="all",
    require_area=False,
    title_case_address=True,
    null_keys_form_groups=False,
    open_survivor="first_non_null",
    week_start="sunday",
    month_name="full",
    calendar_span="raw",
    area_join="left",
    area_title_case="letters",
)
