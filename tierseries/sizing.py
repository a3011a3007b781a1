"""Join strategies and partition counts based on measured sizes, where Spark's estimates are poor."""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tierseries.functions.columns import ColumnOrName, as_column, with_pushdown_barrier
from tierseries.scratch import checkpointed
from tierseries.session import temporary_setting

# Keys with at most this many rows are not worth salting, however small the other keys are.
HARMLESS_ROWS = 200_000

# Sorting this many narrow rows takes about 200 MB per task.
ROWS_PER_TASK = 2**21

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
_BYTES_PER_FIELD = 16
_FIXED_WIDTH = (BooleanType, NumericType, DateType, TimestampNTZType)
_SAMPLED_ROWS_PER_SHARE = 100
_SIEVE_CLASSES = 2**20
_SIEVE_MARKS = 4


def prepare_join_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and choose a join hint from its measured size.

    Spark's size estimate is unreliable after an explode or an aggregation. The DataFrame is
    broadcast if it fits the session's broadcast threshold. Otherwise it uses a sort-merge join, in
    which adaptive query execution (AQE) handles skewed keys.
    """
    df, can_broadcast = _materialize_and_check_size(df)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return the fixed limit on broadcast key hashes, or 0 if broadcast joins are disabled."""
    return _SIEVE_CLASSES if _get_broadcast_threshold(spark) > 0 else 0


class KeyBloomFilter:
    """Filters out rows whose ``keys`` cannot match any in ``lookup_df``, without shuffling them.

    This is a blocked Bloom filter: a key's hash selects one of a fixed number of 64-bit blocks and
    a few bits within it. Only the blocks are broadcast, so the broadcast size is bounded. With a
    million lookup keys, the false positive rate is about 0.1%. Rows with equal keys are either all
    kept or all dropped.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[ColumnOrName]):
        self._wanted = lookup_df
        self._keys = [as_column(key) for key in keys]

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        # Hashes depend on the data type, so cast the lookup keys to the types they have in df.
        key_schema = df.select(*self._keys).schema
        cast_keys = [
            key.try_cast(field.dataType) for key, field in zip(self._keys, key_schema)
        ]
        block_index = F.pmod("key_hash", F.lit(_SIEVE_CLASSES))
        # shiftleft uses only the lowest six bits of the shift amount.
        bit_exprs = [
            f"shiftleft(1L, int(key_hash >> {58 - 6 * n}))" for n in range(_SIEVE_MARKS)
        ]
        bitmask = F.expr(" | ".join(["0L", *bit_exprs]))
        blocks_df = (
            self._wanted.select(F.xxhash64(*cast_keys).alias("key_hash"))
            .groupBy(block_index.alias("wanted_class"))
            .agg(F.bitwise_not(F.bit_or(bitmask)).alias("unmarked"))
        )
        if max_broadcast_keys(df.sparkSession):
            blocks_df = F.broadcast(blocks_df)
        might_match = (block_index == F.col("wanted_class")) & (
            bitmask.bitwiseAND(F.col("unmarked")) == 0
        )
        hashed_df = df.withColumn(
            "key_hash", with_pushdown_barrier(F.xxhash64(*self._keys))
        )
        return hashed_df.join(blocks_df, might_match, "left_semi").drop("key_hash")


def crowded_keys(
    df: DataFrame, keys: Sequence[str], harmless_rows: int = HARMLESS_ROWS
) -> DataFrame | None:
    """Return the skewed keys, each holding over half an average task's rows, or None if none do.

    The result has a join hint and includes ``n_shares``, the number of salt buckets for each key.
    This is estimated from a sample, which affects only the partitioning and never the output rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARE / harmless_rows)
    key_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    total_count, max_count = (
        key_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    skew_threshold = max(
        harmless_rows * fraction,
        total_count / get_shuffle_task_count(df.sparkSession) / 2,
    )
    if max_count <= skew_threshold:
        return None
    n_salts = F.ceil(F.col("count") / skew_threshold).alias("n_shares")
    return prepare_join_lookup(
        key_counts_df.filter(F.col("count") > skew_threshold).select(*keys, n_salts)
    )


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    harmless_rows: int = HARMLESS_ROWS,
) -> DataFrame:
    """Perform an inner or left join that tolerates any amount of key skew in ``large_df``.

    Rows with a skewed key are salted by a hash of their ``salt_by`` column. That key's rows in
    ``small_df``, which must be bounded in number, are replicated to every salt bucket.
    """
    keys = list(keys)
    skewed_keys_df = crowded_keys(large_df, keys, harmless_rows)
    if skewed_keys_df is None:
        return large_df.join(small_df.hint("merge"), keys, how)
    n_salts = F.coalesce("n_shares", F.lit(1))
    salts = (
        F.pmod(F.xxhash64(salt_by), n_salts),
        F.explode(F.sequence(F.lit(0), n_salts - 1)),
    )
    large_df, small_df = [
        fan_out(
            df.join(skewed_keys_df, keys, "left").withColumn("salt", salt),
            *keys,
            "salt",
        )
        for df, salt in zip((large_df, small_df), salts)
    ]
    return large_df.join(small_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt", "n_shares"
    )


def sparse_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join where most rows of ``large_df`` have no match and no key is skewed.

    If ``small_df`` is too large to broadcast, a Bloom filter drops unmatched rows before the
    shuffle, and the rest are repartitioned by row count. Counting them reads ``large_df`` twice.
    """
    small_df, can_broadcast = _materialize_and_check_size(small_df)
    if can_broadcast:
        return large_df.join(F.broadcast(small_df), list(keys))
    if max_broadcast_keys(large_df.sparkSession):
        large_df = KeyBloomFilter(small_df, keys).passing(large_df)
    n_tasks = get_bounded_task_count(
        large_df.sparkSession, large_df.count() + small_df.count()
    )
    large_df, small_df = (df.repartition(n_tasks, *keys) for df in (large_df, small_df))
    return large_df.join(small_df.hint("merge"), list(keys))


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate size ``n_rows``."""
    n_tasks = get_bounded_task_count(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df


def fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all tasks ahead of an expensive operation.

    AQE coalesces partitions by input size, so it would assign a few megabytes of ranges to a
    single task even though they explode into billions of hourly rows.
    """
    return df.repartition(get_shuffle_task_count(df.sparkSession), *keys)


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_bounded_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return enough tasks to stay within ``ROWS_PER_TASK``, using all cores when worthwhile."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // HARMLESS_ROWS
    )
    return max(1, useful_parallelism, math.ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Read files of hourly readings in small, evenly sized input splits within a block.

    A stored reading takes about one byte. A split of the usual size would hold 100 million rows,
    and the usual file open cost would pack all the largest files into one task.
    """
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "4m"),
        temporary_setting(spark, "spark.sql.files.openCostInBytes", "32k"),
    ):
        yield


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast."""
    variable_width_cols = [
        f.name for f in df.schema if not isinstance(f.dataType, _FIXED_WIDTH)
    ]
    byte_lengths = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    ]
    row_bytes = sum(byte_lengths, F.lit(len(df.columns) * _BYTES_PER_FIELD))
    df = checkpointed(df)
    n_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df, n_bytes <= _get_broadcast_threshold(df.sparkSession)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]
