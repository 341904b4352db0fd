"""A paged REST dataset as a parallel Spark scan (Python Data Source API).

The feed serves a dataset as JSON arrays of flat records, a page at a time,
with the query in the URL: a column selection, a row filter, an order and a
limit/offset window. This source turns one dataset into a DataFrame:

* the driver only plans: it learns the row count (from the ``total_rows``
  option, or one request to ``count_url``), caps it by ``limit``, and cuts the
  range into partitions of ``pages_per_partition`` pages;
* each task fetches its own pages on an executor, in order, and yields one
  row per record; nothing passes through the driver;
* pages are requested in a fixed ``order`` so every page is a stable slice;
  a limit keeps the first rows of that order, not an arbitrary subset;
* failed requests are retried with backoff and then fail the task (and, after
  Spark's task retries, the job) instead of silently returning old data.

Remote selection and filtering are passed as options and spliced into
``page_url``, a template with ``{select}``, ``{where}``, ``{order}``,
``{limit}`` and ``{offset}`` placeholders (URL-encoded). ``file://`` URLs work
too, which is how stored pages are replayed.

Filters on the DataFrame travel to the feed as well, where they can: equality,
lists of values and null tests on any column, and comparisons on the columns
that ``sorted_as_text`` lists, such as ISO timestamps. Spark applies every
filter again, so a feed that returns more rows does no harm. They are not sent
if ``limit`` or ``total_rows`` is set, since these count rows before filters.

Usage::

    register(spark)
    df = (spark.read.format("rest_pages").schema("crash_record_id string, crash_date string")
          .option("page_url", "https://host/resource.json?$select={select}&$where={where}"
                              "&$order={order}&$limit={limit}&$offset={offset}")
          .option("count_url", "https://host/resource.json?$select=count(*)&$where={where}")
          .option("select", "crash_record_id, crash_date")
          .option("where", "crash_date between '2023-01-01T00:00:00' and '2023-12-31T23:59:59'")
          .option("page_size", "50000").load())
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

RETRY_STATUS = {429, 500, 502, 503, 504}


class PageRange(InputPartition):
    """Consecutive pages ``[first, first + pages)`` of ``page_size`` rows, the last one possibly short."""

    def __init__(self, offsets: list[tuple[int, int]]):
        self.offsets = offsets


def fetch(url: str, attempts: int = 4, timeout: float = 60.0) -> bytes:
    """GET ``url``; retry throttling and server errors with exponential backoff, then raise."""
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read()
        except urllib.error.HTTPError as err:
            if err.code not in RETRY_STATUS or attempt == attempts - 1:
                raise
        except urllib.error.URLError:
            if attempt == attempts - 1:
                raise
        time.sleep(min(30.0, 0.5 * 2 ** attempt))
    raise RuntimeError(f"no response from {url}")


def _fill(template: str, options: dict[str, str], **values) -> str:
    fields = {k: urllib.parse.quote(str(options.get(k, "")), safe="") for k in ("select", "where", "order")}
    fields.update({k: str(v) for k, v in values.items()})
    return template.format(**fields)


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, (dict, list)) else str(value)


COMPARISONS = {GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


def where_text(found: Filter, sorted_as_text: frozenset[str] = frozenset()) -> str | None:
    """The feed's text for a filter, or None if it has none that keeps at least the same rows."""
    if len(found.attribute if hasattr(found, "attribute") else ()) != 1:
        return None
    column, literal = found.attribute[0], lambda value: "'" + value.replace("'", "''") + "'"
    if isinstance(found, (IsNull, IsNotNull)):
        return f"{column} IS {'NOT ' if isinstance(found, IsNotNull) else ''}NULL"
    if isinstance(found, In):
        values = [v for v in found.value if v is not None]
        return f"{column} IN ({', '.join(map(literal, values))})" if values and all(isinstance(v, str) for v in values) else None
    if not isinstance(getattr(found, "value", None), str):
        return None
    if isinstance(found, EqualTo):
        return f"{column} = {literal(found.value)}"
    if type(found) in COMPARISONS and column in sorted_as_text:
        return f"{column} {COMPARISONS[type(found)]} {literal(found.value)}"
    return None


class RestPagesReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.options = options
        self.page_size = int(options.get("page_size", "1000"))
        self.pages_per_partition = int(options.get("pages_per_partition", "8"))
        if "{order}" in options.get("page_url", "") and not options.get("order"):
            raise ValueError("set order: pages of an unordered dataset can overlap or leave gaps")

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Add what the feed can filter to ``where``; Spark checks all rows again."""
        counted = "{where}" in self.options.get("count_url", "") and "{where}" in self.options.get("page_url", "")
        if counted and not self.options.get("limit") and "total_rows" not in self.options:
            as_text = frozenset(c.strip() for c in self.options.get("sorted_as_text", "").split(","))
            own = [f"({self.options['where']})"] if self.options.get("where") else []
            self.options["where"] = " AND ".join([*own, *filter(None, (where_text(f, as_text) for f in filters))])
        return filters

    def _total_rows(self) -> int:
        if "total_rows" in self.options:
            total = int(self.options["total_rows"])
        elif "count_url" in self.options:
            body = json.loads(fetch(_fill(self.options["count_url"], self.options)))
            total = int(next(iter(body[0].values())))
        else:
            raise ValueError("set total_rows or count_url so the scan can be planned")
        if self.options.get("limit"):
            total = min(total, int(self.options["limit"]))
        return total

    def partitions(self) -> list[PageRange]:
        total = self._total_rows()
        pages = [(offset, min(self.page_size, total - offset)) for offset in range(0, total, self.page_size)]
        step = self.pages_per_partition
        return [PageRange(pages[i:i + step]) for i in range(0, len(pages), step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        names = self.schema.fieldNames()
        template = self.options["page_url"]
        for offset, limit in partition.offsets:
            records = json.loads(fetch(_fill(template, self.options, offset=offset, limit=limit)))
            if not isinstance(records, list):
                raise ValueError(f"page at offset {offset} is not a JSON array")
            if len(records) != limit:
                raise ValueError(f"page at offset {offset} has {len(records)} records instead of {limit}")
            for record in records:
                yield tuple(_text(record.get(n)) for n in names)


class RestPagesSource(DataSource):
    """``format("rest_pages")``: a paged JSON REST dataset; the schema must be given (all text)."""

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        raise ValueError("declare the schema of the records with .schema(...)")

    def reader(self, schema: StructType) -> RestPagesReader:
        return RestPagesReader(schema, dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``format("rest_pages")`` available in ``spark``.

    The reader's code is shipped with the plan (pickled by value), so the
    executors need no installed copy of this package; it uses only the
    standard library there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RestPagesSource)
