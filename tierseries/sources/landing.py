"""The landing zone for month pages, with one file per fetch::

    <YYYY-MM>/<bucket>-<shard>/<series_id>_<tier>_<fetched_at>_<fetch_id>.html

A refetch never overwrites an earlier file, because the streaming file source ignores paths it has
already processed. Each series bucket is sharded by a hash of the fetch ID, so that a frequently
polled series does not overload a single directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.functions.times import format_month, parse_month
from tierseries.model import FETCH_ORDER, PAGE_KEY, TIERS
from tierseries.operators.pages import deduplicate_fetches
from tierseries.sources.documents import (
    read_documents,
    series_bucket_dir,
    stream_documents,
    write_documents,
)

_PATH = r"/(\d{4}-\d\d)/[^/]+/(-?\d+)_([A-Z]+)_([-\d]+T[\dh.]+)_(-?\d+)\.html$"
_WRITE_TASKS_PER_BUCKET = 32

# Spaces and colons are not portable in file names, so 11:05:00 is encoded as T11h05h00.
_IN_TIME, _IN_NAME = " :", "Th"


def land_pages(pages_df: DataFrame, root: str) -> None:
    """Write every non-empty page body to the landing zone, whether or not it is valid."""
    timestamp = F.translate(F.col("fetched_at").cast("string"), _IN_TIME, _IN_NAME)
    file_stem = F.concat_ws("_", "series_id", "tier", timestamp, "fetch_id")
    shard_dir = F.concat_ws(
        "-",
        series_bucket_dir(),
        F.pmod(F.xxhash64("fetch_id"), F.lit(_WRITE_TASKS_PER_BUCKET)),
    )
    path = F.concat_ws(
        "/", format_month("month_start"), shard_dir, F.concat(file_stem, F.lit(".html"))
    )
    write_documents(
        deduplicate_fetches(pages_df.filter(F.col("html") != "")), root, path, "html"
    )


def read_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed pages using the page archive schema, with each file's path as ``url``.

    A file whose path cannot be parsed is treated as a failed fetch, so downstream jobs reject it.
    """
    return _documents_to_pages(read_documents(spark, root, ".html"))


def stream_landed_pages(spark: SparkSession, root: str, batch_bytes: int) -> DataFrame:
    """Streaming version of :func:`read_landed_pages`, limited to ``batch_bytes`` per micro-batch."""
    return _documents_to_pages(stream_documents(spark, root, ".html", batch_bytes))


def _documents_to_pages(documents_df: DataFrame) -> DataFrame:
    def extract_group(index: int) -> Column:
        return F.regexp_extract("path", _PATH, index)

    pages_df = documents_df.select(
        extract_group(5).try_cast("bigint").alias("fetch_id"),
        extract_group(2).try_cast("bigint").alias("series_id"),
        parse_month(extract_group(1)).alias("month_start"),
        F.when(extract_group(3).isin(*TIERS), extract_group(3)).alias("tier"),
        F.col("path").alias("url"),
        F.col("text").alias("html"),
        F.translate(extract_group(4), _IN_NAME, _IN_TIME)
        .try_cast("timestamp_ntz")
        .alias("fetched_at"),
    )
    has_invalid_path = F.greatest(
        *[F.isnull(name) for name in (*PAGE_KEY, *FETCH_ORDER)]
    )
    return pages_df.withColumn(
        "fetch_error", F.when(has_invalid_path, "the file's path cannot be read")
    )
