import io
import json
import tracemalloc
import urllib.parse
from dataclasses import replace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from kerbline import cli
from kerbline.operators.curation import curate_feed
from kerbline.plans.feed_landing import FeedLanding
from kerbline.plans.incremental import NewCollisionLoad
from kerbline.quality.pulls import summarize_pulls
from kerbline.sinks.load_state import LoadState
from kerbline.sources import feed_pages
from kerbline.sources.paged_feed import (
    HttpFeed,
    IncompleteFetchError,
    PagedFeed,
    fetch_feed,
)
from kerbline.streaming.loads import CuratedLoad
from tests.awkward import BAD_BODIES
from tests.helpers import parse_date, parse_datetime, make_responses_df, stop, values


def test_only_json_arrays_of_objects_are_valid(spark):
    # Synthetic malformed response bodies that lenient parsers would accept.
    invalid_bodies = [
        *BAD_BODIES,
        "[{}][{}]",
        "[]]",
        "[],[]",
        '[{"a": NaN}]',
        "[{},]",
        '[{"a": 01.5}]',
    ]
    valid_bodies = [
        "[]",
        " [ {} ]\n",
        '[{"location": "text", "borough": [1]}]',
        '[{"a": 1, "a": 2}]',
    ]
    responses_df = make_responses_df(
        spark, *((1, 0, body) for body in [*invalid_bodies, *valid_bodies])
    )
    assert values(
        feed_pages.filter_failed_responses(responses_df), "response_id"
    ) == list(range(len(invalid_bodies)))
    assert feed_pages.extract_page_records(responses_df, []).count() == 3


def test_unquoted_numbers_preserve_original_text(spark):
    body = """[{"borough": "a\\": 1.50", "latitude": 33.250, "collision_id" : 7, "x": [1.0, 2.0],
                "location": {"longitude":-4.10e1}, "zip_code": -0, "Crash_Time": "1:00"}]"""
    records_df = feed_pages.extract_page_records(
        make_responses_df(spark, (1, 0, body)), []
    )
    columns = (
        "borough",
        "latitude",
        "collision_id",
        "location.longitude",
        "zip_code",
        "crash_time",
    )
    assert values(records_df, *columns) == [
        ('a": 1.50', "33.250", "7", "-4.10e1", "-0", None)
    ]


def test_large_page_is_not_truncated(spark):
    records = [
        {"borough": '\\"' * 50_000},
        *[{"borough": "x"}] * 20_000,
        {"latitude": 1.5},
    ]
    body = json.dumps(records)
    assert (
        feed_pages.extract_page_records(
            make_responses_df(spark, (1, 0, body)), []
        ).count()
        == 20_002
    )


def test_pull_status(spark):
    pulls = {
        1: [(0, "[{}]"), (0, "[{},{}]"), (5, "cut"), (10, "[]"), (30, "[{}]")],
        2: [(0, "[{}]"), (10, "cut"), (20, "[]")],
        3: [(10, "[]")],
        4: [(0, "[{}]")],
        5: [(0, None)],
    }
    responses_df = make_responses_df(
        spark, *((pull_id, *page) for pull_id, pages in pulls.items() for page in pages)
    )
    audit_df = summarize_pulls(feed_pages.index_pulls(responses_df))
    assert values(audit_df, "pull_id", "pages", "records", "status") == [
        (1, 2, 2, "complete"),
        (2, 2, 1, "gap"),
        (3, 1, 0, "gap"),
        (4, 1, 1, "unfinished"),
        (5, 0, 0, "unfinished"),
    ]


def test_json_files_with_differing_keys_share_one_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"collision_id": "1", "location": {"latitude": "1.5"}}\n'
    )
    (tmp_path / "b.json").write_text(
        '[{"collision_id": 2, "borough": "NORTH"}, {"other": 1}]\n'
    )
    curated_df = curate_feed(feed_pages.read_records(spark, str(tmp_path)))
    assert values(curated_df, "collision_id", "borough", "location") == [
        (1, None, '{"latitude":"1.5"}'),
        (2, "NORTH", None),
    ]


def test_malformed_json_file_raises_on_read(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"collision_id": "1"}, {"colli')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        feed_pages.read_records(spark, str(tmp_path)).collect()


def make_fake_feed(size, initial_responses=(), largest_page=None, **options):
    """Build a fake feed of ``size`` records that serves ``initial_responses`` before each page."""
    requested_offsets = []

    def request(after, limit, offset):
        requested_offsets.append(offset)
        if requested_offsets.count(offset) <= len(initial_responses):
            response = initial_responses[requested_offsets.count(offset) - 1]
            if response is None:
                raise TimeoutError
            return response
        ids = range(size)[offset : offset + min(limit, largest_page or limit)]
        location = {"address": str(after)}
        return json.dumps([{"collision_id": n, "location": location} for n in ids])

    return PagedFeed(request, page_size=10, pause_seconds=0, **options)


@pytest.mark.parametrize("size", [0, 40, 135])
def test_every_record_is_fetched_once_despite_failures(spark, size):
    failures = [None, '[{"collision_id": "cut', '{"error": true}']
    feed = make_fake_feed(size, failures, max_connections=3)
    fetched_df = fetch_feed(spark, feed, parse_date("2023-01-01"))
    assert values(
        fetched_df, "collision_id", "page_offset", "location.address"
    ) == sorted((str(n), n // 10 * 10, "2023-01-01") for n in range(size))


def test_type_mismatches_do_not_drop_fetched_records(spark):
    page = '[{"latitude": 1.50, "borough": true, "location": "x"}, {"location": ["x"], "new": 1}]'
    feed = PagedFeed(lambda after, limit, offset: "[]" if offset else page)
    actual = values(fetch_feed(spark, feed, None), "latitude", "borough", "location")
    assert actual == [(None, None, None), ("1.50", "true", None)]


def test_fetch_raises_when_retries_are_exhausted(spark):
    with pytest.raises(PythonException, match="failed 2 times"):
        fetch_feed(spark, make_fake_feed(25, [None, None], attempts=2), None)


@pytest.mark.parametrize(
    ("size", "page_size", "cap"), [(25, 10, 7), (5000, 50_000, 1000)]
)
def test_fetches_all_records_when_server_caps_page_size(spark, size, page_size, cap):
    feed = replace(make_fake_feed(size, largest_page=cap), page_size=page_size)
    actual = values(fetch_feed(spark, feed, None), "record_no", "collision_id")
    assert actual == [(n + 1, str(n)) for n in range(size)]


def test_capped_responses_are_yielded_incrementally():
    pages = [pa.record_batch({"id": [1, 2]})]
    batches = make_fake_feed(25, largest_page=7).read_pages(None, pages)
    assert [batch["record_no"].to_pylist() for batch in batches] == [
        [*range(11, 18)],
        [*range(18, 21)],
        [*range(21, 26)],
    ]


def read_first_page(feed):
    return pa.Table.from_batches(feed.read_pages(None, [pa.record_batch({"id": [0]})]))


def test_full_page_is_not_materialized_as_python_objects():
    body = json.dumps(
        [{"collision_id": n, "borough": f"NORTH {n}"} for n in range(50_000)]
    )
    feed = PagedFeed(lambda after, limit, offset: body)
    assert read_first_page(feed)["collision_id"].to_pylist() == [
        *map(str, range(50_000))
    ]
    tracemalloc.start()
    try:
        read_first_page(feed)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < len(body)


# Synthetic suffixes that invalidate a response only after thousands of valid records.
@pytest.mark.parametrize(
    "ending", ["", ",", ",]", ",1]", ",[]]", "{}]", "]]", "] x", ',{"a":']
)
def test_response_with_malformed_ending_is_retried(ending):
    malformed_body = "[" + ",".join(['{"collision_id": "stale"}'] * 2500) + ending
    page = read_first_page(
        replace(make_fake_feed(3000, [malformed_body]), page_size=2200)
    )
    assert page["collision_id"].to_pylist() == [*map(str, range(2200))]
    assert page["record_no"].to_pylist() == [*range(1, 2201)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16"])
def test_response_parsing_handles_json_whitespace_and_encodings(encoding):
    body = '\r\n[ {"borough": "é},{"}\n,\t{"borough": "]"} ]\n'.encode(encoding)
    page = read_first_page(
        PagedFeed(lambda after, limit, offset: " [\n] " if offset else body)
    )
    assert page["borough"].to_pylist() == ["é},{", "]"]


def test_single_spurious_empty_response_does_not_stop_pagination(spark):
    assert fetch_feed(spark, make_fake_feed(35, ["[]"]), None).count() == 35


@pytest.mark.parametrize("max_connections", [1, 2, 8])
def test_fetch_raises_when_records_follow_empty_page(spark, max_connections):
    feed = make_fake_feed(35, max_connections=max_connections)
    feed_with_gap = replace(
        feed, request=lambda *args: "[]" if args[2] == 10 else feed.request(*args)
    )
    with pytest.raises(IncompleteFetchError, match="offset 10"):
        fetch_feed(spark, feed_with_gap, None)


def test_landing_job_lands_and_loads_each_run_exactly_once(spark, tmp_path):
    def make_feed(*records):
        payload = [{"collision_id": n, "crash_date": date} for n, date in records]
        return PagedFeed(
            lambda after, limit, offset: json.dumps(payload[offset : offset + 1])
        )

    job = FeedLanding(
        f"{tmp_path}/landing", NewCollisionLoad.below(spark, str(tmp_path), 30)
    )
    job.run(
        make_feed(("1", "2023-05-31"), ("x", "2023-05-01")),
        parse_datetime("2023-06-01"),
    )
    assert job.cutoff() == parse_date("2023-05-01")
    with pytest.raises(PythonException):
        job.run(make_fake_feed(25, [None], attempts=1), parse_datetime("2023-06-02"))
    assert (job.deliveries().count(), job.cutoff()) == (2, parse_date("2023-05-01"))

    with stop(LoadState, "commit"):
        job.run(
            make_feed(("01", "2023-05-31"), ("2", "2023-05-20")),
            parse_datetime("2023-06-02"),
        )
    job.run(make_feed(("3", "2023-06-01")), parse_datetime("2023-06-02"))
    landed_rows = values(job.deliveries(), "delivery_id", "collision_id")
    assert [collision_id for _, collision_id in landed_rows] == ["1", "x", "01", "2"]
    assert values(job.load.target.read(), "collision_id") == [1, 2]
    assert values(job.load.rejects.read(), "collision_id") == ["x"]

    stream = CuratedLoad(spark, f"{tmp_path}/stream")
    stream.run(job.landing)
    assert stream.read().count() == 4
    path_args = (
        f"--{name}={tmp_path}/other-{name}" for name in ("target", "state", "rejects")
    )
    cli.main(["lookback-load", "--source", job.landing, *path_args])
    assert values(spark.read.parquet(f"{tmp_path}/other-target"), "collision_id") == [
        1,
        2,
    ]


def test_http_request_includes_date_filter_order_limit_and_offset(monkeypatch):
    def echo_query(request, timeout):
        return io.BytesIO(urllib.parse.urlsplit(request.full_url).query.encode())

    monkeypatch.setattr("urllib.request.urlopen", echo_query)
    # Placeholder URL; urlopen is patched, so no request is sent.
    query = HttpFeed("https://feed.invalid/crashes.json")(
        parse_date("2023-01-01"), 50, 100
    )
    assert dict(urllib.parse.parse_qsl(query.decode())) == {
        "$where": "crash_date > '2023-01-01'",
        "$order": "collision_id",
        "$limit": "50",
        "$offset": "100",
    }
