"""Read and write directory trees as DataFrames with one row per file."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.filesystem import Location, escape_glob
from tierseries.functions.columns import ColumnOrName, as_column
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import fan_out
from tierseries.sources.transfer import list_folders, load_files, save_files

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SERIES_PER_SHELF = 1000


def series_bucket_dir() -> Column:
    """Return the name of the bucket directory shared by 1,000 consecutive series IDs.

    A single directory would grow without bound, and one per series would be slow to list.
    """
    return F.expr(f"series_id div {_SERIES_PER_SHELF}")


def write_documents(
    df: DataFrame, root: str, path: Column, text: ColumnOrName
) -> DataFrame:
    """Write each row's ``text`` as UTF-8 to its ``path`` under ``root`` and return the paths.

    Rows with null text are skipped. Spark's built-in writers append a newline, need a directory
    per file, and move those directories sequentially on job commit. Here each task writes its rows
    verbatim, each file appears atomically, and task retries or reruns overwrite the same files.
    """
    root_dir = Location(df.sparkSession, root)
    root_dir.create_folder()
    files_df = df.select(
        path.alias("path"), as_column(text).cast("binary").alias("body")
    )
    save_fn = partial(save_files, root_uri=root_dir.uri())
    return stage_to_parquet(
        files_df.filter(F.isnotnull("body")).mapInArrow(save_fn, "path string"),
        "saved-files",
    )


def list_documents(
    spark: SparkSession, root: str, suffix: str, depth: int = 3
) -> DataFrame:
    """Return the ``path``, relative to ``root``, of each file whose name ends with ``suffix``.

    Spark's built-in readers list every file on the driver. Here tasks list one level of the tree
    at a time, and the results are repartitioned between levels. The last of the ``depth`` levels
    is listed recursively.
    """
    root_uri = Location(spark, root).uri()
    entries_df = spark.range(0, 1, 1, 1).selectExpr("'' AS path", "true AS is_folder")
    for level in range(1, depth + 1):
        list_fn = partial(list_folders, root_uri=root_uri, recursive=level == depth)
        partitioned_df = entries_df if level == 1 else fan_out(entries_df, "path")
        entries_df = partitioned_df.mapInArrow(list_fn, entries_df.schema)
    return entries_df.filter(
        ~F.col("is_folder") & F.col("path").endswith(suffix)
    ).select("path")


def load_documents(paths_df: DataFrame, root: str) -> DataFrame:
    """Load the full ``path`` and ``text`` of the listed files, distributed evenly across tasks."""
    load_fn = partial(load_files, root_uri=Location(paths_df.sparkSession, root).uri())
    files_df = fan_out(paths_df, "path").mapInArrow(load_fn, "path string, body binary")
    return files_df.select("path", F.col("body").cast("string").alias("text"))


def read_documents(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Read the full ``path`` and ``text`` of each file under ``root`` ending with ``suffix``."""
    return load_documents(list_documents(spark, root, suffix), root)


def stream_documents(
    spark: SparkSession, root: str, suffix: str, batch_bytes: int
) -> DataFrame:
    """Streaming version of :func:`read_documents`, limited to ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    rate_limited_reader = reader.options(
        pathGlobFilter=f"*{suffix}", maxBytesPerTrigger=batch_bytes
    )
    files_df = rate_limited_reader.load(escape_glob(root), recursiveFileLookup=True)
    return files_df.select("path", F.col("content").cast("string").alias("text"))
