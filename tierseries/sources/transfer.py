"""Executor-side I/O: listing, reading and writing files, and downloading URLs.

Spark has no built-ins for these. The module is pickled by value with the tasks and imports nothing
from this package, so the package does not need to be installed on executors.
"""

import posixpath
import secrets
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from http.client import HTTPException
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = (
    "fetch_id bigint, body binary, fetched_at timestamp_ntz, fetch_error string"
)

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "body": pa.binary(),
        "fetched_at": pa.timestamp("us"),
        "fetch_error": pa.string(),
    }
)
_BODIES_PER_BATCH = 64
_ENTRIES_PER_BATCH = 10_000
_WEB_SCHEMES = ("http", "https")
_TRANSIENT_STATUS = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings for fetching from publishers.

    ``max_parallel`` limits concurrent requests and defaults to one per core. Of these, at most
    ``max_per_host`` go to the same host. Responses are landed in chunks of about ``chunk_size``
    per parallel task. URLs come from input data, so a file system mirror is only read if its
    scheme is in the ``schemes`` allowlist.
    """

    max_parallel: int | None = None
    max_per_host: int = 4
    chunk_size: int = 5000
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    schemes: tuple[str, ...] = _WEB_SCHEMES


def save_files(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``body`` to its ``path``, and yield the written paths."""
    (fs, root), created_dirs = resolve_file_system(root_uri), set()
    for batch in batches:
        for path, body in zip(batch["path"].to_pylist(), batch["body"]):
            if ".." in path.split("/"):
                raise ValueError(f"{path} leads out of {root_uri}")
            target = f"{root}/{path}"
            if (parent_dir := posixpath.dirname(target)) not in created_dirs:
                fs.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            write_file_atomically(fs, target, body.as_buffer())
        yield batch.select(["path"])


def write_file_atomically(
    fs: pyarrow.fs.FileSystem, path: str, body: bytes | pa.Buffer
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(body)
    fs.move(temp_path, path)


def list_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each ``path`` marked ``is_folder`` with its contents, skipping hidden entries."""
    fs, root = resolve_file_system(root_uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            selector = pyarrow.fs.FileSelector(
                f"{root}/{folder}".rstrip("/"), recursive=recursive
            )
            entries = (
                (x.path[len(root) :], x.is_file) for x in fs.get_file_info(selector)
            )
            visible = (
                (path[1:], not is_file) for path, is_file in entries if "/." not in path
            )
            while chunk := list(islice(visible, _ENTRIES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)


def load_files(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Read each ``path``, and yield its full URI and ``body``."""
    fs, root = resolve_file_system(root_uri)
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    while chunk := list(islice(paths, _BODIES_PER_BATCH)):
        bodies = [_read_file(fs, f"{root}/{path}") for path in chunk]
        yield pa.record_batch(
            {"path": [f"{root_uri}/{path}" for path in chunk], "body": bodies}
        )


def download(
    batches: Iterator[pa.RecordBatch], policy: FetchPolicy, clock_shift: timedelta
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` sequentially, and append the response columns."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BODIES_PER_BATCH):
            rows = batch.slice(start, _BODIES_PER_BATCH)
            responses = [
                _fetch_response(url, policy, clock_shift)
                for url in rows["url"].to_pylist()
            ]
            response_batch = pa.RecordBatch.from_pylist(
                responses, _RESPONSE_ARROW_SCHEMA
            )
            names = rows.schema.names + response_batch.schema.names
            yield pa.record_batch(rows.columns + response_batch.columns, names=names)


def fetch_with_retries(url: str | None, policy: FetchPolicy) -> bytes:
    """Return the body at ``url``, retrying transient failures with exponential backoff."""
    if url is None:
        raise ValueError("no address")
    scheme = urllib.parse.urlsplit(url).scheme
    if scheme not in policy.schemes:
        raise ValueError(f"the scheme is not one of {', '.join(policy.schemes)}")
    if scheme not in _WEB_SCHEMES:
        return _read_file(*resolve_file_system(url))
    attempt = 1
    while True:
        try:
            with urllib.request.urlopen(
                url, timeout=policy.timeout_seconds
            ) as response:
                return response.read()
        except (OSError, HTTPException) as error:
            if attempt >= policy.attempts or not _is_transient_error(error):
                raise
        time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
        attempt += 1


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system for ``uri`` and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_file(fs: pyarrow.fs.FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _fetch_response(
    url: str | None, policy: FetchPolicy, clock_shift: timedelta
) -> dict:
    """Fetch ``url`` and return a response record with its body or error.

    Tasks share no counter, so the ID is random and the microsecond timestamp provides the ordering.
    """
    now = datetime.now(UTC).replace(tzinfo=None) + clock_shift
    metadata = {"fetch_id": secrets.randbits(63), "fetched_at": now}
    try:
        return {**metadata, "body": fetch_with_retries(url, policy)}
    except (OSError, HTTPException, ValueError) as error:
        return {**metadata, "fetch_error": f"{type(error).__name__}: {error}"}


def _is_transient_error(error: Exception) -> bool:
    if isinstance(error, urllib.error.HTTPError):
        return error.code in _TRANSIENT_STATUS
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    return isinstance(cause, TimeoutError | ConnectionError | HTTPException)
