"""Data quality checks on stored series: gaps, tier runs, anomalies and revised readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.matrix import cell_value
from tierseries.functions.readings import fetched_before_month_end, has_reading
from tierseries.functions.times import from_epoch_hour, month_of
from tierseries.model import FETCH_ORDER, PAGE_KEY
from tierseries.operators.blocks import (
    block_window,
    value_at_offset,
    with_block_overlap,
    without_margins,
)
from tierseries.operators.runs import collapse_runs, collapse_hours_to_spans
from tierseries.operators.series import keep_last
from tierseries.sizing import prepare_join_lookup

SPIKE_THRESHOLD_NT = 40
STUCK_HOURS = 8


def gap_runs(stored_df: DataFrame) -> DataFrame:
    """Find runs of missing hours between each series' readings. ``stored_df`` includes tombstones.

    Each span of readings emits two events: one closes the previous gap and one opens the next.
    These events and the deleted hours are positioned at half-hour resolution, so they still sort
    correctly when a span is a single reading. A gap is then the run from one opening event up to
    the next.
    """
    first, last = F.col("first"), F.col("last")

    def make_event(position: Column, opens=None, closes=None, n_deleted=0) -> Column:
        fields = dict(
            first=position,
            last=position,
            opens=opens,
            closes=closes,
            n_deleted=n_deleted,
        )
        return F.struct(
            *[F.lit(value).cast("int").alias(name) for name, value in fields.items()]
        )

    boundaries = F.array(
        make_event(2 * first, closes=first - 1),
        make_event(2 * last + 1, opens=last + 1),
    )
    deletions = F.array(make_event(2 * first, n_deleted=last - first + 1))
    events = collapse_hours_to_spans(
        stored_df.withColumn("held", has_reading()), "held"
    ).select(
        "series_id", F.inline(F.when(F.col("held"), boundaries).otherwise(deletions))
    )
    aggregations = {"opens": F.max, "closes": F.max, "n_deleted": F.sum}
    return (
        collapse_runs(events, lambda _: F.isnull("opens"), aggregations)
        .filter(F.col("opens") <= F.col("closes"))
        .select(
            "series_id",
            from_epoch_hour("opens").alias("gap_start"),
            from_epoch_hour("closes").alias("gap_end"),
            (F.col("closes") - F.col("opens") + 1).cast("bigint").alias("n_hours"),
            "n_deleted",
        )
    )


def find_tier_runs(readings: DataFrame) -> DataFrame:
    """Find runs of readings with the same tier in each series. Missing hours do not end a run."""
    n_readings = F.col("last") - F.col("first") + 1
    runs = collapse_runs(
        collapse_hours_to_spans(readings, "tier").withColumn("n_readings", n_readings),
        lambda previous: previous("tier") == F.col("tier"),
        {"tier": F.max, "n_readings": F.sum},
    )
    return runs.select(
        "series_id",
        from_epoch_hour("first").alias("run_start"),
        from_epoch_hour("last").alias("run_end"),
        "tier",
        "n_readings",
    )


def suspect_readings(
    readings: DataFrame,
    spike_nt: float = SPIKE_THRESHOLD_NT,
    stuck_hours: int = STUCK_HOURS,
) -> DataFrame:
    """Return anomalous readings, with ``finding`` set to ``spike`` or ``stuck``.

    A spike is more than ``spike_nt`` above, or below, both adjacent hours. A stuck reading is part
    of a run of at least ``stuck_hours`` consecutive hours with the same value.
    """
    value = F.col("value_nt")
    hour = F.col("hour")
    window = block_window()
    rise, fall = F.col("rise"), F.col("fall")
    lookahead = stuck_hours - 1
    is_spike = ((rise > spike_nt) & (fall > spike_nt)) | (
        (rise < -spike_nt) & (fall < -spike_nt)
    )
    run_start = F.max(F.when(~rise.eqNullSafe(0), hour)).over(window)
    is_stuck = F.bool_or(hour - F.col("run_start") >= lookahead).over(
        window.rangeBetween(0, lookahead)
    )
    return (
        with_block_overlap(readings, before=max(lookahead, 1), after=max(lookahead, 1))
        .withColumns(
            {"rise": value - value_at_offset(-1), "fall": value - value_at_offset(1)}
        )
        .withColumn("run_start", run_start)
        .withColumn("finding", F.when(is_spike, "spike").when(is_stuck, "stuck"))
        .transform(without_margins)
        .filter(F.isnotnull("finding"))
        .select("series_id", "ts", "value_nt", "tier", "finding")
    )


def audit_values(readings: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Compare stored readings with the latest valid page for the same series, month and tier.

    A sync only detects gaps and tier changes, so it misses corrections within a tier. A reading is
    *unchecked* if there is no page, if it was fetched after the page, or if the page had no value
    for it yet. Otherwise it is classified as *withdrawn*, *revised* or *confirmed*.

    Pages are not exploded; each reading looks up its own cell after the join. No join key has more
    than 744 rows, which bounds skew.
    """
    latest_pages = keep_last(valid_pages, PAGE_KEY, FETCH_ORDER).select(
        *PAGE_KEY,
        "fetch_id",
        "days",
        F.col("fetched_at").alias("page_at"),
        fetched_before_month_end("month_start").alias("was_open"),
    )
    published = F.col("published")
    finding = F.col("finding")
    is_page_stale = (F.col("page_at") < F.col("fetched_at")) | (
        published.isNull() & F.col("was_open")
    )
    classification = (
        F.when(F.isnull("fetch_id") | is_page_stale, "unchecked")
        .when(published.isNull(), "withdrawn")
        .when(published != F.col("value_nt"), "revised")
        .otherwise("confirmed")
    )
    abs_change = F.when(
        finding == "revised", F.abs(published - F.col("value_nt"))
    ).otherwise(0)
    findings = ("unchecked", "withdrawn", "revised", "confirmed")
    return (
        readings.withColumn("month_start", month_of("ts"))
        .join(prepare_join_lookup(latest_pages), list(PAGE_KEY), "left")
        .withColumn(
            "published", cell_value(F.element_at("days", F.day("ts")), F.hour("ts"))
        )
        .withColumn("finding", classification)
        .groupBy(*PAGE_KEY, "fetch_id")
        .agg(
            F.count("*").alias("n_readings"),
            *[F.count_if(finding == name).alias(f"n_{name}") for name in findings],
            F.max(abs_change).alias("max_abs_change"),
        )
    )
