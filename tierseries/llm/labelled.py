"""Bounded sampling of labelled documents, the only data collected when fitting a classifier."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.llm.ragged import Ragged
from tierseries.llm.words import text_or_empty


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total bytes of a training sample. Documents are not truncated."""

    n_docs: int = 20_000
    n_bytes: int = 2**26


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[Column], Column],
    limits: SampleLimits,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample documents by text hash and return their features and labels in hash order.

    ``featurize`` maps a text column to a numeric array. Null ids and labels are ignored. Texts are
    deduplicated and conflicting labels are averaged. The text itself is never shuffled.
    """
    text = text_or_empty("text")
    hashed = docs.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))
    sizes = hashed.groupBy("doc_id", "digest").agg(
        F.max(F.octet_length("text")).alias("n_bytes")
    )
    avg_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("double")).alias("label")
    )
    sample_keys = (
        sizes.filter(F.col("n_bytes") <= limits.n_bytes)
        .join(avg_labels.dropna(), "doc_id")
        .groupBy("digest")
        .agg(
            *[F.min(name).alias(name) for name in ("doc_id", "n_bytes")], F.avg("label")
        )
        .toDF("digest", "doc_id", "n_bytes", "label")
        .orderBy("digest")
        .limit(limits.n_docs)
        .toArrow()
    )
    sample_keys = sample_keys.filter(
        sample_keys["n_bytes"].to_numpy().cumsum() <= limits.n_bytes
    )
    broadcast_keys = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = (
        hashed.join(broadcast_keys, ["doc_id", "digest"])
        .select("digest", "label", featurize(F.col("text")).alias("features"))
        .dropDuplicates(["digest"])
        .toArrow()
    )
    order = np.argsort(sample["digest"].to_numpy())
    features = [
        row for chunk in sample["features"].chunks for row in Ragged.from_lists(chunk)
    ]
    return [features[i] for i in order], sample["label"].to_numpy()[order]
