"""Near-duplicate detection with SimHash fingerprints and Golay-code LSH keys.

Finding the groups reads the texts once and never shuffles them. Fingerprints are deduplicated
before keys are generated, so a group's cost depends only on its number of distinct fingerprints.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierseries.functions.columns import ColumnOrName
from tierseries.llm.columns import apply_in_batches, unique_column_name
from tierseries.llm.components import with_components
from tierseries.llm.golay import bit_patterns, lsh_keys
from tierseries.llm.ragged import Ragged
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import fan_out, salted_join

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MAX_SUPPORTED_DISTANCE = 4


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the ``bigint`` SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text.tobytes(), shingle_words)
            for text in Ragged.from_texts(texts)
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_in_batches(simhash, text, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    ids in the component are null.
    """
    return _assign_components(docs, shingle_words, max_distance)[
        "row.doc_id", "fingerprint", "component_id"
    ]


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by a hash of the text, and identical rows are deduplicated.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    min_row_key = F.min(F.struct(F.isnull("row.doc_id"), "row"))["row"]
    join_key = unique_column_name(docs, "row")
    keys_to_keep = groups.groupBy("root").agg(
        _flatten_row_key(min_row_key).alias(join_key)
    )
    keyed_docs = docs.withColumn(join_key, _flatten_row_key(_row_key())).dropDuplicates(
        [join_key]
    )
    return keyed_docs.join(keys_to_keep, join_key, "left_semi").drop(join_key)


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 16
) -> DataFrame:
    """Return all pairs of the distinct ``fingerprints`` within ``max_distance``. Pairs may repeat.

    Buckets larger than ``max_bucket_size`` are not self-joined. Their members are instead re-keyed
    by every value within half the Hamming distance, rounded up. This misses no pairs and bounds
    the bucket size by the number of such values: 65 at distance 2.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")

    def generate_lsh_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = lsh_keys(bits := batch[0].to_numpy(), max_distance)
            yield pa.record_batch({"key": keys.values, "bits": bits[keys.owners()]})

    repartitioned = fan_out(fingerprints.toDF("bits"), "bits")
    keyed = repartitioned.mapInArrow(generate_lsh_keys, "key bigint, bits bigint")
    with_bucket_size = keyed.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    candidates = stage_to_parquet(with_bucket_size.filter("size > 1"), "golay-buckets")

    flip_masks = np.array(bit_patterns(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    skewed = (
        candidates.filter(F.col("size") > max_bucket_size).select("bits").distinct()
    )
    probes = skewed.select("bits", F.explode(F.lit(flip_masks.tolist())).alias("flip"))
    small_buckets = candidates.filter(F.col("size") <= max_bucket_size).drop("size")
    buckets = small_buckets.union(probes.selectExpr("bits ^ flip", "bits"))

    pairs = buckets.toDF("key", "one").join(buckets.toDF("key", "other"), "key")
    distance = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return pairs.filter(
        (F.col("one") < F.col("other")) & (distance <= max_distance)
    ).drop("key")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    node = fingerprint("text", shingle_words).alias("node")
    rows = stage_to_parquet(docs.select(_row_key().alias("row"), node), "fingerprints")
    nodes = stage_to_parquet(
        rows.groupBy("node").agg(F.min("row.doc_id").alias("least_id")), "distinct"
    )
    components = with_components(
        nodes, find_close_pairs(nodes.select("node"), max_distance)
    )
    return salted_join(rows, components, ["node"], "row").withColumnRenamed(
        "node", "fingerprint"
    )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _flatten_row_key(row_key: Column) -> Column:
    """Build a string join key. Spark would cast a struct key and shuffle the texts a second time."""
    return F.concat_ws(":", row_key["text_hash"], row_key["doc_id"])


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        n_set = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * n_set.astype(np.int64) - len(batch)
    return bit_votes > 0
