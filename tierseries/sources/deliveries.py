"""Track the order in which deliveries were first merged into a store, so replays are idempotent.

Page IDs and feed batch IDs are not comparable, so when both sources deliver the same series and
month with the same fetch time, arrival order breaks the tie. On its first merge, each delivery is
assigned a permanent sequence number, ``turn``, one greater than the other source's highest for
that series, month and fetch time.

Within a source, IDs increase in arrival order. A delivery is therefore never assigned a later turn
than one with a higher ID, and turn and ID together define a total order over all versions of an
hourly reading.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.model import SOURCE_FEED, SOURCE_PAGE, MONTH_KEY
from tierseries.scratch import checkpointed
from tierseries.sizing import prepare_join_lookup
from tierseries.sources.partitioned import TableLayout, PartitionedTable

_FETCH_TIME_KEY = (*MONTH_KEY, "fetched_at")
_OTHER_SOURCE = {SOURCE_FEED: SOURCE_PAGE, SOURCE_PAGE: SOURCE_FEED}

DELIVERY_KEY = (*_FETCH_TIME_KEY, "delivery_id")
MERGE_TURNS_LAYOUT = TableLayout(
    "series_id bigint, month_start date, fetched_at timestamp_ntz, turn int, last_id bigint",
    (*_FETCH_TIME_KEY, "turn"),
    dated_by="month_start",
    precedence=lambda: ["last_id"],
)


class DeliveryLog:
    """Stores the highest merged delivery ID per source, series, month, fetch time and turn."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = {
            name: PartitionedTable(spark, f"{path}/{name}", MERGE_TURNS_LAYOUT)
            for name in _OTHER_SOURCE
        }

    def tied(self, deliveries_df: DataFrame, source: str) -> DataFrame | None:
        """Return a join lookup of the ``turn`` for each delivery that ties with the other source.

        All other deliveries have turn 0. If the other source has no recorded deliveries, return
        None without evaluating ``deliveries_df``.
        """
        source_table = self._tables[source]
        other_table = self._tables[_OTHER_SOURCE[source]]
        for table in (source_table, other_table):
            table.recover()
        if not other_table.exists():
            return None
        deliveries_df = checkpointed(deliveries_df.select(*DELIVERY_KEY).distinct())
        prior_turns_df = source_table.read_groups(deliveries_df).withColumn(
            "had", F.struct("turn", "last_id")
        )
        next_turns_df = other_table.read_groups(deliveries_df).withColumn(
            "next_turn", F.col("turn") + 1
        )
        ties_df = (
            prior_turns_df.unionByName(next_turns_df, allowMissingColumns=True)
            .groupBy(*_FETCH_TIME_KEY)
            .agg(
                F.collect_list("had").alias("had"),
                F.max("next_turn").alias("next_turn"),
            )
            .filter(F.isnotnull("next_turn"))
        )
        candidate_turns = F.filter(
            "had", lambda entry: entry.last_id >= F.col("delivery_id")
        )
        turn = F.coalesce(F.array_min(candidate_turns).turn, "next_turn").alias("turn")
        return prepare_join_lookup(
            deliveries_df.join(ties_df, list(_FETCH_TIME_KEY)).select(
                *DELIVERY_KEY, turn
            )
        )

    def record(self, deliveries_df: DataFrame, source: str) -> None:
        """Upsert the highest delivery ID for each ``turn`` into the source's log table."""
        turns_df = deliveries_df.groupBy(*MERGE_TURNS_LAYOUT.key).agg(
            F.max("delivery_id").alias("last_id")
        )
        self._tables[source].merge(turns_df)
        self._tables[source].compact_overgrown(max_growth=math.inf)
