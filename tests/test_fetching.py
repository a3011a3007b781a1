"""Test URL fetching. HTTP responses are mocked, so no network access is needed."""

import io
import urllib.error
import urllib.request

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import list_parquet_files, make_df, collect_sorted_rows
from tierseries.sources.publishers import fetch_all
from tierseries.sources.transfer import FetchPolicy, fetch_with_retries

URL = "https://a.example/final/index.html"
NO_BACKOFF_POLICY = FetchPolicy(backoff_seconds=0)


@pytest.fixture
def answers(monkeypatch):
    """Mock ``urlopen`` and return its queue of response bodies and exceptions to raise."""
    queue = []

    def mock_urlopen(url, timeout):
        response = queue.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    return queue


def status(code):
    return urllib.error.HTTPError(URL, code, "made up", {}, None)


def test_retries_transient_failures(answers):
    answers += [status(503), urllib.error.URLError(TimeoutError()), b"page"]
    assert fetch_with_retries(URL, NO_BACKOFF_POLICY) == b"page"


@pytest.mark.parametrize(("code", "n_attempts"), [(404, 1), (503, 3)])
def test_raises_on_persistent_failures(answers, code, n_attempts):
    answers += [status(code)] * 5
    with pytest.raises(urllib.error.HTTPError):
        fetch_with_retries(URL, NO_BACKOFF_POLICY)
    assert len(answers) == 5 - n_attempts


def test_rejects_file_scheme_by_default(tmp_path):
    (tmp_path / "page").write_text("x")
    with pytest.raises(ValueError, match="scheme"):
        fetch_with_retries((tmp_path / "page").as_uri(), NO_BACKOFF_POLICY)


def test_records_failures_as_rows_and_persists_responses(spark, tmp_path):
    bodies = {"empty": b"", "page": b"\xff\r\n"}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    urls = [(name, (tmp_path / name).as_uri()) for name in [*bodies, "gone"]]
    urls += [("null", None), ("odd", "http://[")]
    urls_df = make_df(spark, "name string, url string", urls)
    landing_dir = str(tmp_path / "landing")

    fetched_df = fetch_all(
        urls_df, landing_dir, FetchPolicy(max_parallel=1, schemes=("file",))
    )
    (tmp_path / "page").write_bytes(b"changed afterwards")

    assert collect_sorted_rows(
        fetched_df.selectExpr("name", "body", "fetch_error IS NULL")
    ) == [
        ("empty", b"", True),
        ("gone", None, False),
        ("null", None, False),
        ("odd", None, False),
        ("page", b"\xff\r\n", True),
    ]
    assert len(list_parquet_files(landing_dir)) == 1


def test_interrupted_fetch_resumes_with_remaining_urls(spark, tmp_path, monkeypatch):
    paths = [tmp_path / str(n) for n in range(12)]
    landing_dir = str(tmp_path / "landing")
    urls_df = make_df(spark, "url string", [(path.as_uri(),) for path in paths])
    policy = FetchPolicy(max_parallel=2, chunk_size=2, schemes=("file",))
    original_write = DataFrameWriter.parquet

    def fail_on_second_chunk(writer, path, **options):
        if path == landing_dir and list_parquet_files(landing_dir):
            raise ConnectionError
        original_write(writer, path, **options)

    for path in paths:
        path.write_text("early")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_second_chunk)
        fetch_all(urls_df, landing_dir, policy)
    n_persisted = spark.read.parquet(landing_dir).count()
    for path in paths:
        path.write_text("late")

    body_counts_df = fetch_all(urls_df, landing_dir, policy).groupBy("body").count()
    assert collect_sorted_rows(body_counts_df) == [
        (b"early", n_persisted),
        (b"late", 12 - n_persisted),
    ]


def test_limits_tasks_per_host(spark, tmp_path):
    urls_df = spark.range(200).selectExpr(
        "printf('https://h%d.example/%d', id % 4, id) AS url"
    )
    reject_all_policy = FetchPolicy(max_parallel=8, max_per_host=2, schemes=())
    fetched_df = fetch_all(urls_df, str(tmp_path), reject_all_policy)
    host_tasks_df = fetched_df.select(
        F.substring("url", 9, 2).alias("host"), F.input_file_name()
    ).distinct()
    assert (
        collect_sorted_rows(host_tasks_df.groupBy("host").count(), "count")
        == [(2,)] * 4
    )
