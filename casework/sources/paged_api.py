"""A Spark data source that reads a paged request API in parallel.

The source splits created time into half-open slices and gives each slice to
one input partition, so executors page through slices side by side and no
record passes through the driver.  A slice is read in short periods, one after
another, since a source passes over all earlier records of a period to answer a page.
Inside a period, pages are requested in offset order (``page_size`` records each). Pages are sorted by all requested columns: records
that tie in them are equal, so none is lost or doubled where a page ends, however the
source orders ties. A page is retried after a timeout only, with an
exponential pause, at most ``max_attempts`` times; any other error fails the
task (Spark's task retry then applies).  A period ends at its first empty page.

The HTTP client is not part of this module: the ``fetch`` option names an
importable function ``module:function`` with the signature

    fetch(slice_start, slice_end, offset, limit, columns, order_by, **settings) -> list[dict]

that raises ``TimeoutError`` on a read timeout.  ``slice_end`` is None for the last period of a source without an ``end``.
Options ``fetch.<name>`` are passed on as settings ``<name>``, for instance an address. Only ``columns`` are asked for:
all 19 of the request schema, or those that the option ``columns`` lists.
``order_by`` lists the columns to sort by.  Record values arrive as strings (or missing keys) and are
parsed to the types of the request schema.

Usage::

    spark.dataSource.register(PagedRequestSource)
    df = (spark.read.format("paged_requests")
          .option("fetch", "mypkg.client:fetch_page")
          .option("start", "2025-01-01T00:00:00")
          .option("end", "2025-12-01T00:00:00")                     # optional; without it, up to the newest record
          .option("columns", "sr_number,status,created_date")      # optional
          .option("slices", "64").load())
    df.where(F.col("created_date") >= "2025-03-01")   # narrows the slices (filter pushdown)

Filter pushdown needs a session with ``spark.sql.python.filterPushdown.enabled``; without it, set the option
``push_filters`` to false and give the bound as ``start``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from casework.schemas import REQUEST_COLUMNS, REQUEST_FIELDS, REQUEST_SCHEMA

DEFAULT_PAGE_SIZE = 2000
DEFAULT_MAX_ATTEMPTS = 5
#: Periods aim at this many pages; the first one is short, and none is longer than the last value.
PERIOD_PAGES, FIRST_PERIOD, LONGEST_PERIOD = 10, dt.timedelta(hours=1), dt.timedelta(days=7)


def _parse_ts(value: str | None) -> dt.datetime | None:
    if value is None:
        return None
    try:
        return dt.datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None


def _parse_int(value: str | None) -> int | None:
    try:
        return int(value) if value is not None else None
    except (TypeError, ValueError):
        return None


def _parse_float(value: str | None) -> float | None:
    try:
        return float(value) if value is not None else None
    except (TypeError, ValueError):
        return None


def _converter(dtype_name: str):
    return {"string": lambda v: v if v is None or isinstance(v, str) else str(v),
            "timestamp_ntz": _parse_ts, "bigint": _parse_int, "double": _parse_float}[dtype_name]


_CONVERTERS = {name: _converter(dtype.simpleString()) for name, dtype in REQUEST_FIELDS}


def record_to_row(record: dict, columns: Sequence[str] = REQUEST_COLUMNS) -> tuple:
    """A sparse string record as a row of ``columns``; absent keys and unparsable values are null."""
    return tuple(_CONVERTERS[name](record.get(name)) for name in columns)


def chosen_columns(options: dict) -> list[str]:
    """The columns that the option ``columns`` lists, in its order; all without it."""
    columns = [c.strip() for c in options.get("columns", ",".join(REQUEST_COLUMNS)).split(",")]
    if unknown := [c for c in columns if c not in _CONVERTERS]:
        raise ValueError(f"unknown request columns: {', '.join(unknown)}")
    return columns


def load_fetch(path: str):
    module, _, func = path.partition(":")
    return getattr(importlib.import_module(module), func)


class SlicePartition(InputPartition):
    """One half-open slice [start, end) of created time, as ISO text; without an end, all from ``start`` on."""

    def __init__(self, start: str, end: str | None):
        super().__init__((start, end))
        self.start = start
        self.end = end


def time_slices(start: dt.datetime, end: dt.datetime, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``n`` half-open slices covering [start, end)."""
    n = max(1, n)
    step = (end - start) / n
    bounds = [start + step * i for i in range(n)] + [end]
    return [(bounds[i], bounds[i + 1]) for i in range(n) if bounds[i] < bounds[i + 1]]


def fetch_with_retry(fetch, slice_start, slice_end, offset, limit, columns, order_by, max_attempts, pause_base=2.0):
    """One page; retried after a timeout only, pausing ``pause_base ** attempt`` seconds between attempts."""
    for attempt in range(1, max_attempts + 1):
        try:
            return fetch(slice_start, slice_end, offset, limit, columns, order_by)
        except TimeoutError:
            if attempt == max_attempts:
                raise
            if pause_base > 0:
                time.sleep(pause_base ** attempt)
    raise AssertionError("unreachable")


def read_slice(fetch, slice_start, slice_end, page_size, columns, order_by, max_attempts, pause_base):
    """Every record from ``slice_start`` to ``slice_end``, paging in offset order until the first empty page."""
    offset = 0
    while True:
        page = fetch_with_retry(fetch, slice_start, slice_end, offset, page_size, columns, order_by, max_attempts, pause_base)
        if not page:
            return
        for record in page:
            yield record_to_row(record, columns)
        offset += page_size


def read_in_periods(read, start: dt.datetime, end: dt.datetime, aim: int):
    """Every record of [start, end), where ``read(a, b)`` gives those of [a, b).

    Each period's length follows from the records in the one before, so that it holds about ``aim`` of them.
    """
    length = FIRST_PERIOD
    while start < end:
        until, found = min(start + length, end), 0
        for row in read(start, until):
            found += 1
            yield row
        start = until
        length = min(max(length * min(aim / max(found, 1), 4), dt.timedelta(seconds=1)), LONGEST_PERIOD)


class PagedRequestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.since: dt.datetime | None = _parse_ts(options.get("since"))

    def partitions(self):
        start, end = _parse_ts(self.options["start"]), _parse_ts(self.options.get("end"))
        last = end or dt.datetime.now()
        if self.since is not None and self.since > start:
            start = self.since if end is None else min(self.since, end)
        # A bound at or after the end leaves one slice, which reads nothing if the source has an end.
        slices = time_slices(start, last, int(self.options.get("slices", "8"))) or [(start, start if end is None else end)]
        partitions = [SlicePartition(a.isoformat(), b.isoformat()) for a, b in slices]
        if end is None:
            partitions[-1].end = None
        return partitions

    def read(self, partition: SlicePartition):
        if partition.end is not None and partition.start >= partition.end:
            return
        settings = {name.removeprefix("fetch."): value for name, value in self.options.items() if name.startswith("fetch.")}
        fetch = partial(load_fetch(self.options["fetch"]), **settings)
        columns = chosen_columns(self.options)
        page_size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        attempts, pause_base = int(self.options.get("max_attempts", DEFAULT_MAX_ATTEMPTS)), float(self.options.get("pause_base", "2.0"))

        def read(start: dt.datetime, end: dt.datetime | None):
            return read_slice(fetch, start.isoformat(), end and end.isoformat(), page_size, columns, columns, attempts, pause_base)

        start, end = _parse_ts(partition.start), _parse_ts(partition.end)
        known = max(start, end or dt.datetime.now())
        yield from read_in_periods(read, start, known, PERIOD_PAGES * page_size)
        if end is None:
            yield from read(known, None)


class FilteringRequestReader(PagedRequestReader):
    """A reader that also narrows its slices by the query's filters."""

    def pushFilters(self, filters):
        """Take ``created_date >= t`` / ``> t`` as a lower bound on the slices; other filters stay in Spark."""
        from pyspark.sql.datasource import GreaterThan, GreaterThanOrEqual

        for f in filters:
            if isinstance(f, (GreaterThan, GreaterThanOrEqual)) and f.attribute == ("created_date",):
                value = f.value if isinstance(f.value, dt.datetime) else _parse_ts(str(f.value))
                if value is not None and (self.since is None or value > self.since):
                    self.since = value
            yield f  # Spark re-applies every filter, so pushing one never changes results.


class PagedRequestSource(DataSource):
    """``spark.read.format("paged_requests")``: the request API read slice by slice on the executors."""

    @classmethod
    def name(cls) -> str:
        return "paged_requests"

    def schema(self):
        return StructType([REQUEST_SCHEMA[name] for name in chosen_columns(self.options)])

    def reader(self, schema):
        reader = PagedRequestReader if self.options.get("push_filters", "true").lower() == "false" else FilteringRequestReader
        return reader(dict(self.options))
