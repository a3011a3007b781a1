"""Readers and writers for directories of text files::

    <bucket>/<series_id>_<YYYY>.txt                          one year of a series
    <bucket>/<series_id>/<prefix>_<YYYY>.txt                 the same, in a per-series directory
    <bucket>/<series_id>/<prefix>_<YYYY>_<M>_realtime.txt    a month, saved during that month
    <bucket>/<series_id>/<prefix>_<YYYY>_<M>_lastmonth.txt   a month, saved during the next month
    <bucket>/<series_id>/datatype_intervals.txt              the series' tier catalog

Per-series directories use the layout of single-series tools. To read one with a different name,
pass its ``series_id``. Files are read whole because line order matters. A file whose path cannot be
parsed is returned with a null ``series_id``, so that it can be reported.

Each writer reads back and returns the files it has just written, excluding those of earlier runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.filesystem import Location
from tierseries.functions.times import parse_day
from tierseries.model import CURRENT_FILE, LAST_FILE
from tierseries.operators.catalog import CATALOG_HEADER
from tierseries.operators.saved_files import YEAR_FORMAT
from tierseries.sources.documents import (
    list_documents,
    load_documents,
    read_documents,
    series_bucket_dir,
    write_documents,
)

CATALOG_FILE_NAME = "datatype_intervals.txt"
DEFAULT_PREFIX = "series"

# File name suffix for each kind of month file.
_FILE_KIND_SUFFIXES = {CURRENT_FILE: "realtime", LAST_FILE: "lastmonth"}

_YEAR_FILE_PATTERN = r"_(\d{1,4})\.txt$"
_MONTH_FILE_PATTERN = r"_(\d{4})_(\d\d?)_([a-z]+)\.txt$"
_SERIES_FILE_PATTERN = r"/(-?\d+)_\d+\.txt$"
_SERIES_FOLDER_PATTERN = r"/-?\d+/(-?\d+)/[^/]*$"


def has_valid_path() -> Column:
    """Return whether a loaded file's metadata could be parsed from its path."""
    return F.isnotnull("series_id")


def write_year_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write each ``file_text``, overwriting only the file for that series and year."""
    path = F.format_string(
        "%s/%s_%04d.txt", series_bucket_dir(), "series_id", "file_year"
    )
    return _documents_to_year_files(
        load_documents(write_documents(files_df, root, path, "file_text"), root)
    )


def write_series_folders(
    year_files_df: DataFrame,
    catalog_files_df: DataFrame,
    series_df: DataFrame,
    root: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Sync the directories of ``series_df`` with the given year files and catalogs.

    Files are never deleted. Stale year files and catalogs left by an earlier run are truncated to
    their header. The other files are returned with a ``file_label``: their year, or
    ``catalog``.
    """
    spark = series_df.sparkSession
    root_exists = Location(spark, root).exists()
    year_file_name = F.format_string("%s_%04d.txt", F.lit(prefix), "file_year")
    files_df = year_files_df.withColumn("name", year_file_name).unionByName(
        catalog_files_df.withColumn("name", F.lit(CATALOG_FILE_NAME)),
        allowMissingColumns=True,
    )
    written_df = _write_to_series_folders(files_df, root, F.col("name"))
    if root_exists:
        stale_df = list_documents(spark, root, ".txt").join(
            written_df, "path", "left_anti"
        )
        _write_to_series_folders(
            _build_header_only_files(stale_df, series_df, prefix), root, F.col("name")
        )
    label = F.when(_is_catalog_file(), "catalog").otherwise(
        _extract_from_path(_YEAR_FILE_PATTERN)
    )
    return _add_file_metadata(load_documents(written_df, root), None, file_label=label)


def write_month_files(
    files_df: DataFrame, root: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write each ``file_text``, overwriting only the file for that series, month and kind."""
    year_month = (F.year("month_start"), F.month("month_start"))
    suffix = _map_values(F.col("file_kind"), _FILE_KIND_SUFFIXES)
    file_name = F.format_string("%s_%04d_%d_%s.txt", F.lit(prefix), *year_month, suffix)
    return _documents_to_month_files(
        load_documents(_write_to_series_folders(files_df, root, file_name), root)
    )


def read_year_files(
    spark: SparkSession, root: str, series_id: int | None = None
) -> DataFrame:
    """Read the text files under ``root``, excluding catalogs, and add their ``file_year``."""
    return _documents_to_year_files(
        read_documents(spark, root, ".txt"), series_id
    ).filter(~_is_catalog_file())


def read_month_files(
    spark: SparkSession, root: str, series_id: int | None = None
) -> DataFrame:
    """Read the text files under ``root``, and add their ``month_start`` and ``file_kind``."""
    return _documents_to_month_files(read_documents(spark, root, ".txt"), series_id)


def _documents_to_year_files(
    documents_df: DataFrame, series_id: int | None = None
) -> DataFrame:
    return _add_file_metadata(
        documents_df,
        series_id,
        file_year=_extract_from_path(_YEAR_FILE_PATTERN).try_cast("int"),
    )


def _documents_to_month_files(
    documents_df: DataFrame, series_id: int | None = None
) -> DataFrame:
    year, month, suffix = (
        _extract_from_path(_MONTH_FILE_PATTERN, index) for index in (1, 2, 3)
    )
    month_start = parse_day(F.concat_ws("-", year, month, F.lit("1")))
    kind = _map_values(
        suffix, {suffix: kind for kind, suffix in _FILE_KIND_SUFFIXES.items()}
    )
    return _add_file_metadata(
        documents_df, series_id, month_start=month_start, file_kind=kind
    )


def _build_header_only_files(
    paths_df: DataFrame, series_df: DataFrame, prefix: str
) -> DataFrame:
    """Build header-only files for the paths that an export of ``series_df`` could have written."""
    file_name = F.substring_index("path", "/", -1)
    header = F.when(file_name == CATALOG_FILE_NAME, CATALOG_HEADER).when(
        F.regexp_replace(file_name, r"_\d{4}\.txt\z", "/") == f"{prefix}/",
        YEAR_FORMAT.header,
    )
    series_ids_df = series_df.select("series_id").distinct()
    return (
        paths_df.withColumns(
            {"name": file_name, "file_text": F.concat(header, F.lit("\n"))}
        )
        .join(series_ids_df, F.regexp_extract("path", "(.*)/", 1) == _series_folder())
        .drop("path")
    )


def _is_catalog_file() -> Column:
    return F.col("path").endswith(f"/{CATALOG_FILE_NAME}")


def _extract_from_path(pattern: str, group_index: int = 1) -> Column:
    return F.nullif(F.regexp_extract("path", pattern, group_index), F.lit(""))


def _map_values(column: Column, mapping: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(column == key, value) for key, value in mapping.items()])


def _series_folder() -> Column:
    return F.concat_ws("/", series_bucket_dir(), "series_id")


def _write_to_series_folders(
    files_df: DataFrame, root: str, file_name: Column
) -> DataFrame:
    return write_documents(
        files_df, root, F.concat_ws("/", _series_folder(), file_name), "file_text"
    )


def _add_file_metadata(
    documents_df: DataFrame, series_id: int | None, **metadata: Column
) -> DataFrame:
    id_from_path = F.coalesce(
        _extract_from_path(_SERIES_FILE_PATTERN),
        _extract_from_path(_SERIES_FOLDER_PATTERN),
    )
    series_id_col = (id_from_path if series_id is None else F.lit(series_id)).try_cast(
        "bigint"
    )
    is_parsed = F.least(F.lit(True), *[F.isnotnull(name) for name in metadata])
    return (
        documents_df.withColumns(metadata)
        .withColumn("series_id", F.when(is_parsed, series_id_col))
        .select("series_id", *metadata, F.col("text").alias("file_text"), "path")
    )
