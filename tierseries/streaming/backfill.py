"""Backfill a streaming job from historical data archived as tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.filesystem import Location
from tierseries.overlap import run_concurrently
from tierseries.scratch import new_scratch_path
from tierseries.sizing import fan_out
from tierseries.sources.tables import SCHEMAS, Tables
from tierseries.streaming.job import StreamJob, read_inbox

# For each table, the ID column that increases with arrival order.
ARRIVAL_ID_COLUMNS = {
    "month_pages": "fetch_id",
    "index_pages": "fetch_id",
    "range_requests": "request_id",
    "hourly_feed": "batch_id",
}


def backfill(
    job: StreamJob, tables: Tables, *table_names: str, n_deliveries: int = 3
) -> DataFrame:
    """Replay entire tables through a new job in arrival order, and return its result.

    The rows land in an inbox directory in ``n_deliveries`` chunks. After each chunk, the job
    resumes from its checkpoint, processes the available data and stops, as in a scheduled run.
    """
    spark = tables.spark
    inboxes = {name: new_scratch_path(spark, f"{name}-inbox") for name in table_names}
    run_concurrently(
        spark,
        *[
            partial(_stage_deliveries, tables, name, inboxes[name], n_deliveries)
            for name in table_names
        ],
    )
    for delivery_id in range(n_deliveries):
        for inbox in inboxes.values():
            staged_dir = Location(spark, f"{inbox}-held/delivery={delivery_id}")
            if staged_dir.exists():
                staged_dir.move_to(Location(spark, f"{inbox}/{delivery_id}"))
        job.catch_up(
            *[read_inbox(spark, inboxes[name], SCHEMAS[name]) for name in table_names]
        )
    return job.result()


def _stage_deliveries(tables: Tables, name: str, inbox: str, n_deliveries: int) -> None:
    """Create the inbox and stage the table next to it, partitioned into equal arrival ID ranges."""
    Location(tables.spark, inbox).create_folder()
    arrival_id = F.col(ARRIVAL_ID_COLUMNS[name])
    min_id, max_id = (
        tables.read(name).agg(F.min(arrival_id), F.max(arrival_id)).fillna(0).first()
    )
    boundaries = [
        min_id + (max_id - min_id + 1) * i // n_deliveries
        for i in range(1, n_deliveries)
    ]
    delivery_id = sum(
        [(arrival_id >= boundary).cast("int") for boundary in boundaries], F.lit(0)
    )
    staged_df = fan_out(tables.read(name), ARRIVAL_ID_COLUMNS[name]).withColumn(
        "delivery", delivery_id
    )
    staged_df.write.partitionBy("delivery").parquet(f"{inbox}-held")
