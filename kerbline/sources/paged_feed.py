"""Fetch records from a paginated API.

Executors request pages in parallel. The end of the feed is only known once a page comes back
empty, so pages are fetched in rounds that double in size. Each round is written to Parquet
immediately, so later actions or executor loss do not trigger another download.

A short response does not mark the end of the feed, since servers may silently cap response sizes.
Each task keeps requesting from the next offset until its page is full or a response is empty.
"""

import datetime
import json
import re
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from kerbline.schema import FEED_RECORD_SCHEMA, extend_schema
from kerbline.workspace import new_scratch_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 50_000
_MAX_PAGES_PER_TASK = 16
_RECORDS_PER_BATCH = 1000
_ARRAY_START = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*(?P<end>\][ \t\n\r]*\Z)?")
_RECORD_DELIMITER = re.compile(r"[ \t\n\r]*(?:,[ \t\n\r]*|(?P<end>\][ \t\n\r]*\Z))")

# Takes a date, a limit and an offset, and returns that slice of the records dated after the date
# as a JSON array, in a stable order. Raises if the request fails.
PageRequest = Callable[[datetime.date | None, int, int], str | bytes]


class IncompleteFetchError(RuntimeError):
    """Raised when some records could not be fetched. No partial result is returned."""


@dataclass(frozen=True)
class HttpFeed:
    """A ``PageRequest`` for endpoints that take ``$where``, ``$limit`` and ``$offset``."""

    url: str
    order_by: str = "collision_id"
    timeout_seconds: float = 120
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, after: datetime.date | None, limit: int, offset: int) -> bytes:
        # Without a sort order, the server may duplicate or skip records across pages.
        query = {"$order": self.order_by, "$limit": limit, "$offset": offset}
        if after is not None:
            query["$where"] = f"crash_date > '{after.isoformat()}'"
        page_url = f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(query)}"
        request = urllib.request.Request(page_url, headers=dict(self.headers))
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read()


@dataclass(frozen=True)
class PagedFeed:
    """A feed with its pagination, retry and concurrency settings.

    Each request is tried up to ``attempts`` times, with exponential backoff starting at
    ``pause_seconds``. At most ``max_connections`` requests run concurrently.
    """

    request: PageRequest
    schema: StructType = field(default_factory=lambda: FEED_RECORD_SCHEMA)
    page_size: int = PAGE_SIZE
    attempts: int = 4
    pause_seconds: float = 1.0
    max_connections: int = 64

    def read_pages(
        self, after: datetime.date | None, page_numbers: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch the given pages within a task and yield their records, one response at a time."""
        record_type = pa.struct(to_arrow_schema(self.schema))
        for batch in page_numbers:
            for page in batch["id"].to_pylist():
                yield from self._read_page(after, page * self.page_size, record_type)

    def _read_page(
        self, after: datetime.date | None, offset: int, record_type: pa.StructType
    ) -> Iterator[pa.RecordBatch]:
        position, end = offset, offset + self.page_size
        while position < end:
            response = self._answer(after, position, _to_arrow_string_type(record_type))
            if not response:
                return
            records = pa.Table.from_struct_array(
                response[: end - position].cast(record_type)
            )
            record_numbers = pa.array(
                range(position + 1, position + 1 + len(records)), pa.int64()
            )
            with_offset = records.append_column(
                "page_offset", pa.repeat(offset, len(records))
            )
            yield from with_offset.append_column(
                "record_no", record_numbers
            ).to_batches()
            position += len(records)

    def _answer(
        self, after: datetime.date | None, offset: int, raw_type: pa.StructType
    ) -> pa.ChunkedArray:
        fetch_records = partial(self._request_records, after, offset, raw_type)
        # An empty response ends the fetch, so confirm it with a second request.
        return fetch_records() or fetch_records()

    def _request_records(
        self, after: datetime.date | None, offset: int, raw_type: pa.StructType
    ) -> pa.ChunkedArray:
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                return _parse_page(
                    _decode_body(self.request(after, self.page_size, offset)), raw_type
                )
            except Exception as error:
                last_error = error
        message = (
            f"The page at offset {offset} failed {self.attempts} times: {last_error!r}"
        )
        raise IncompleteFetchError(message) from last_error


def fetch_feed(
    spark: SparkSession, feed: PagedFeed, after: datetime.date | None
) -> DataFrame:
    """Fetch all records dated after ``after``, adding ``page_offset`` and 1-based ``record_no``."""
    landing_dir = new_scratch_path(spark, "feed-pages")
    schema = extend_schema(feed.schema, page_offset=LongType(), record_no=LongType())
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    pages, page_sizes = (
        range(min(feed.max_connections, spark.sparkContext.defaultParallelism)),
        [],
    )
    # Fetch at least one page past the first incomplete page to confirm the end of the feed.
    while all(size == feed.page_size for size in page_sizes[:-1]):
        path = f"{landing_dir}/from-page-{pages.start}"
        pages_df = spark.range(
            pages.start, pages.stop, 1, min(len(pages), feed.max_connections)
        )
        pages_df.mapInArrow(partial(feed.read_pages, after), schema).write.parquet(path)
        counts = dict(reader.parquet(path).groupBy("page_offset").count().collect())
        page_sizes += [counts.get(page * feed.page_size, 0) for page in pages]
        next_page_count = min(
            2 * len(pages), _MAX_PAGES_PER_TASK * feed.max_connections
        )
        pages = range(pages.stop, pages.stop + next_page_count)
    last_page = next(
        page for page, size in enumerate(page_sizes) if size < feed.page_size
    )
    if any(page_sizes[last_page + 1 :]):
        end = last_page * feed.page_size + page_sizes[last_page]
        raise IncompleteFetchError(
            f"The feed gave no records at offset {end}, but some after it."
        )
    return reader.parquet(landing_dir)


def _decode_body(body: str | bytes) -> str:
    if isinstance(body, str):
        return body
    return body.decode(json.detect_encoding(body), "surrogatepass")


def _parse_page(body: str, raw_type: pa.StructType) -> pa.ChunkedArray:
    """Parse the entire response up front, so that a malformed one emits no records.

    Records are converted in batches because Python objects use several times the memory of Arrow.
    """
    records, batches = _iter_json_objects(body), []
    while batch := list(islice(records, _RECORDS_PER_BATCH)):
        batches.append(_to_arrow(batch, raw_type))
    return pa.chunked_array(batches, raw_type)


def _iter_json_objects(body: str) -> Iterator[dict]:
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    delimiter = _ARRAY_START.match(body)
    while delimiter and body.startswith("{", delimiter.end()):
        record, end = decoder.raw_decode(body, delimiter.end())
        yield record
        delimiter = _RECORD_DELIMITER.match(body, end)
    if not (delimiter and delimiter["end"]):
        raise ValueError("The response is not a JSON array of objects.")


def _to_arrow(records: list[dict], raw_type: pa.StructType) -> pa.StructArray:
    try:
        return pa.array(records, raw_type)
    except (pa.ArrowInvalid, pa.ArrowTypeError):
        return pa.array(
            [_coerce_value(record, raw_type) for record in records], raw_type
        )


def _to_arrow_string_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_struct(data_type):
        return pa.struct(
            {child.name: _to_arrow_string_type(child.type) for child in data_type}
        )
    return pa.string()


def _coerce_value(value: object, data_type: pa.DataType) -> dict | str | None:
    """Coerce mistyped values to JSON text for string fields and to null for struct fields."""
    if not pa.types.is_struct(data_type):
        return value if value is None or isinstance(value, str) else json.dumps(value)
    if isinstance(value, dict):
        return {
            child.name: _coerce_value(value.get(child.name), child.type)
            for child in data_type
        }
    return None
