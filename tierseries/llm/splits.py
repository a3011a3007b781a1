"""Repartition tables that have too few input splits to use all cores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_for_parallelism(
    df: DataFrame, min_rows_per_task: int = 1000
) -> DataFrame:
    """Repartition a Parquet table if that at least doubles the number of non-empty partitions.

    Each row group is read by a single task, however expensive its rows are to process. Partition
    sizes are only checked when there are fewer files than cores, and the check reads no columns.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores:
        return df
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    n_non_empty, n_rows = partition_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    n_partitions = min(n_cores, n_rows // min_rows_per_task)
    return df.repartition(n_partitions) if n_partitions >= 2 * n_non_empty > 0 else df
