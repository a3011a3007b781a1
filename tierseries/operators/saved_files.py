"""Parse and render the tab-separated files that store a series by year or by month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import with_pushdown_barrier, full_match
from tierseries.functions.readings import mask_sentinel
from tierseries.functions.times import timestamp_at_hour, month_of, format_month
from tierseries.model import HOUR_KEY, LAST_FILE, MONTH_KEY, REAL_TIME, TIERS
from tierseries.operators.series import union_series, drop_missing, keep_last
from tierseries.sizing import prepare_join_lookup, fan_out

YEAR_FILE_KEY = ("series_id", "file_year")

_TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):00:00"
_VALUE_REGEX = r"(?:-?[0-9]+(?:\.0)?)?"
_TIER_REGEX = f"(?:{'|'.join(TIERS)})"


@dataclass(frozen=True)
class TextFormat:
    """Schema of a saved file, mapping each header name to the regex its values must match."""

    fields: dict[str, str]

    @property
    def header(self) -> str:
        return "\t".join(self.fields)

    @property
    def line_pattern(self) -> str:
        return "\t".join(self.fields.values())


YEAR_FORMAT = TextFormat(
    {"Date": _TIME_REGEX, "Values": _VALUE_REGEX, "datatype": _TIER_REGEX}
)
MONTH_FORMAT = TextFormat({"Date": _TIME_REGEX, "value": _VALUE_REGEX})


def is_valid_line() -> Column:
    """Return whether a parsed line is well formed and dated within its file's year or month."""
    return F.isnotnull("ts")


def parse_year_files(files: DataFrame) -> DataFrame:
    """Parse year files into one row per data line. See :func:`is_valid_line` to filter them."""
    lines = _parse_lines(files, YEAR_FORMAT, F.format_string("%04d-", "file_year"))
    return lines.withColumn("tier", F.substring_index("line", "\t", -1))


def parse_month_files(files: DataFrame) -> DataFrame:
    """Parse month files into one row per data line. Their tier is always real-time."""
    lines = _parse_lines(files, MONTH_FORMAT, format_month("month_start"))
    return lines.withColumn("tier", F.lit(REAL_TIME))


def deduplicate_year_lines(lines: DataFrame) -> DataFrame:
    """Keep the last valid line for each hour of a year file, even if its value is empty.

    All invalid lines are retained, and only they keep their raw text.
    """
    invalid_text, invalid_line_no = [
        F.when(~is_valid_line(), F.col(name)) for name in ("line", "line_no")
    ]
    keyed_lines = lines.withColumns({"line": invalid_text, "apart": invalid_line_no})
    return keep_last(keyed_lines, [*YEAR_FILE_KEY, "ts", "apart"], ["line_no"]).drop(
        "apart"
    )


def deduplicate_month_lines(lines: DataFrame) -> DataFrame:
    """Keep one valid month-file line per series and hour, even if its value is empty.

    The file saved after the month ended takes precedence over the one saved during it. Within a
    file, later lines take precedence.
    """
    order = [F.col("file_kind") == LAST_FILE, "line_no"]
    return keep_last(lines.filter(is_valid_line()), HOUR_KEY, order)[
        *HOUR_KEY, "value_nt", "file_kind"
    ]


def lines_to_readings(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert valid lines to readings, dropping missing values."""
    return drop_missing(lines.filter(is_valid_line())).select(
        *HOUR_KEY, "value_nt", "tier", *extra_cols
    )


def union_saved_files(year_files: DataFrame, month_files: DataFrame) -> DataFrame:
    """Union the readings from year and month files, adding ``origin`` and keeping duplicates."""
    parsed_dfs = (
        parse_year_files(year_files).withColumn("origin", F.lit("year")),
        parse_month_files(month_files).withColumnRenamed("file_kind", "origin"),
    )
    return union_series(*[lines_to_readings(df, "origin") for df in parsed_dfs])


def reconcile(year_files: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the hours where year files and the store differ, for years that have a file."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renames = {"value_nt": f"{prefix}_value", "tier": f"{prefix}_tier"}
        return df.select(*HOUR_KEY, *renames).withColumnsRenamed(renames)

    store_readings = readings.withColumn("file_year", F.year("ts")).join(
        prepare_join_lookup(year_files.select(*YEAR_FILE_KEY)),
        list(YEAR_FILE_KEY),
        "left_semi",
    )
    difference = (
        F.when(F.isnull("store_value"), "only_file")
        .when(F.isnull("file_value"), "only_store")
        .when(F.col("file_value") != F.col("store_value"), "value")
        .when(F.col("file_tier") != F.col("store_tier"), "tier")
    )
    compared_cols = ("file_value", "file_tier", "store_value", "store_tier")
    return (
        prefix_columns(
            lines_to_readings(deduplicate_year_lines(parse_year_files(year_files))),
            "file",
        )
        .join(prefix_columns(store_readings, "store"), list(HOUR_KEY), "full")
        .select(*HOUR_KEY, difference.alias("difference"), *compared_cols)
        .filter(F.isnotnull("difference"))
    )


def describe_year_files(files: DataFrame) -> DataFrame:
    """Return one row per year file, with control totals that a consumer can use to verify it."""
    tier_count_cols = zip(("n_final", "n_provisional", "n_realtime"), reversed(TIERS))
    return (
        parse_year_files(files)
        .groupBy(*YEAR_FILE_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.min_by("ts", "line_no").cast("string").alias("first_date"),
            F.max_by("ts", "line_no").cast("string").alias("last_date"),
            F.sum("value_nt").alias("value_sum"),
            *[
                F.count_if(F.col("tier") == tier).alias(name)
                for name, tier in tier_count_cols
            ],
        )
    )


def render_year_files(df: DataFrame) -> DataFrame:
    """Render one ``file_text`` per series and year, omitting hours without a reading."""
    readings = drop_missing(df).withColumn("file_year", F.year("ts"))
    return _render_files(readings, YEAR_FILE_KEY, YEAR_FORMAT, "tier")


def render_month_files(df: DataFrame) -> DataFrame:
    """Render one ``file_text`` per series, month and ``file_kind``, leaving null values empty."""
    with_month = df.withColumn("month_start", month_of("ts"))
    return _render_files(with_month, (*MONTH_KEY, "file_kind"), MONTH_FORMAT)


def _parse_lines(
    files: DataFrame, text_format: TextFormat, date_prefix: Column
) -> DataFrame:
    """Parse files into lines. Timestamps are fixed-width, so fields are extracted by position."""
    lines = F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")
    day = F.substring("line", 1, 10)
    hour = F.substring("line", 12, 2)
    value = F.substring_index(F.substr("line", F.lit(21)), "\t", 1)
    fields = F.struct(
        timestamp_at_hour(day.try_cast("date"), hour.cast("int")).alias("ts"),
        F.when(value != "", value.cast("double")).alias("value"),
    )
    is_well_formed = F.startswith("line", "period") & full_match(
        "line", text_format.line_pattern
    )
    return (
        files.withColumn("period", date_prefix)
        .select("*", F.posexplode(lines).alias("line_no", "line"))
        .filter(~F.col("line").isin("", text_format.header))
        .withColumn("fields", with_pushdown_barrier(F.when(is_well_formed, fields)))
        .withColumns(
            {
                "line_no": F.col("line_no") + 1,
                "ts": F.col("fields.ts"),
                "value_nt": mask_sentinel("fields.value"),
            }
        )
        .drop("file_text", "period", "fields")
    )


def _render_files(
    df: DataFrame, file_key: tuple, text_format: TextFormat, *extra_cols: str
) -> DataFrame:
    """Render each file's text. Rows are unique by hour, so a file collects a year's worth at most."""
    value = F.coalesce(F.col("value_nt").cast("bigint").cast("string"), F.lit(""))
    line = F.concat_ws("\t", F.col("ts").cast("string"), value, *extra_cols)
    lines = F.sort_array(F.collect_list(line))
    text = F.concat_ws("\n", F.lit(text_format.header), lines, F.lit(""))
    return fan_out(df, *file_key).groupBy(*file_key).agg(text.alias("file_text"))
