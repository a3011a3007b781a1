"""Tests that only tables Spark cannot split are repartitioned."""

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tierseries.llm.splits import repartition_for_parallelism
from tierseries.scratch import stage_to_parquet


def make_parquet_table(spark, n_rows, n_files):
    """Create a Parquet table of duplicate ids, a third of which are null."""
    return stage_to_parquet(
        spark.range(0, n_rows, 1, n_files).selectExpr("nullif(id % 3, 0) id"), "ids"
    )


def test_single_large_row_group_is_repartitioned_evenly_preserving_rows(spark):
    df = make_parquet_table(spark, 4000, n_files=1)
    repartitioned_df = repartition_for_parallelism(df)
    assert collect_sorted_rows(
        repartitioned_df.groupBy(F.spark_partition_id()).count()
    ) == [(0, 2000), (1, 2000)]
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(df)


@pytest.mark.parametrize("n_rows, n_files", [(4000, 2), (1500, 1), (0, 1)])
def test_already_split_small_or_empty_table_is_not_shuffled(spark, n_rows, n_files):
    df = make_parquet_table(spark, n_rows, n_files)
    assert repartition_for_parallelism(df) is df
