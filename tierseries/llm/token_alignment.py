"""Align two tokenizations of a corpus and learn a mapping between their token ids.

The token boundaries common to both vocabularies split a text into *groups*. Every pair of an A
token and a B token in the same group is a *link*. Cross-tokenizer distillation uses the groups;
embedding transfer uses the link counts.

Texts are never shuffled, and links are aggregated by id pair rather than enumerated.
"""

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName
from tierseries.llm.columns import (
    apply_in_batches,
    row_slices,
    materialize_in_batches,
    unique_column_name,
    with_struct_fields,
)
from tierseries.llm.ragged import Ragged, run_bounds, expand_ranges
from tierseries.llm.token_spans import TokenizerPair

# A ``pair`` packs the B id into this many low bits and the A id into the bits above.
ID_BITS = 20

# Bytes of text tokenized per slice. Larger slices mean fewer words are tokenized more than once.
_SLICE_BYTES = 2**25

# Batch sizes in bytes for texts and links sent to Python. Links don't benefit from larger batches.
TEXT_BATCH_BYTES = 2**23
_LINK_BATCH_BYTES = 2**21

_GROUPS = "array<struct<end: int, a_ids: array<int>, b_ids: array<int>>>"
_LINKS = "array<struct<pair: bigint, n: bigint>>"
_SUMMARY = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    f"groups_sha256 string, links {_LINKS}"
)


def align_token_groups(text: ColumnOrName, tokenizers: TokenizerPair) -> Column:
    """Return a text's aligned groups in order, each with its UTF-8 ``end`` offset and token ids.

    Both tokenizers see the text with a leading space, which belongs to the first group, and treat
    special token strings as plain text. A text has no groups if it is null, empty, or fails to
    round-trip through either tokenizer. Invalid UTF-8 is replaced with U+FFFD.
    """

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in row_slices(batch, _SLICE_BYTES):
                yield from tokenizers.align(Ragged.from_texts(batch[row_slice]))
                # Workers are reused, and Arrow would otherwise hold freed memory until they exit.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(align, _GROUPS).asNondeterministic()(F.make_valid_utf8(text))


def add_token_links(docs: DataFrame, groups: ColumnOrName) -> DataFrame:
    """Summarize :func:`align_token_groups` as ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    Also adds ``links``, which lists each distinct id ``pair`` with its link count ``n``, and
    ``groups_sha256``, a checksum for comparing runs that hashes the ids as ``a1,a2|b1;a3|b2,b3``.
    Rows with no groups get zero counts and an empty checksum.
    """
    return with_struct_fields(docs, apply_in_batches(_summarize, groups, _SUMMARY))


def count_links(links_df: DataFrame) -> DataFrame:
    """Count the rows containing each linked (``a_id``, ``b_id``) pair, including duplicate rows.

    ``is_best`` flags the pairs with the highest ``n_docs`` for their A id, including ties.
    """
    counts_df = (
        links_df.select(F.explode("links.pair").alias("pair")).groupBy("pair").count()
    )
    a_id = F.shiftright("pair", ID_BITS)
    b_id = F.col("pair") % 2**ID_BITS
    return counts_df.select(
        "pair",
        a_id.cast("int").alias("a_id"),
        b_id.cast("int").alias("b_id"),
        F.col("count").alias("n_docs"),
        (F.col("count") == F.max("count").over(Window.partitionBy(a_id))).alias(
            "is_best"
        ),
    )


def score_links(
    links_df: DataFrame, counts_df: DataFrame, max_common: int = 2**20
) -> DataFrame:
    """Replace each row's ``links`` with scores based on their frequency in ``counts_df``.

    ``n_best`` is the number of links whose pair has ``is_best`` set, and ``count_sum`` is the sum
    of ``n_docs`` over all links. Up to ``max_common`` of the most frequent pairs are sent to the
    tasks as an in-memory lookup. The rest are joined, and none of them can skew the join because
    at least that many pairs are about as frequent or more so.
    """
    counts_df = materialize_in_batches(counts_df, "link-counts", _LINK_BATCH_BYTES)
    min_count = _min_common_count(counts_df, max_common)
    lookup = _CommonPairLookup(counts_df.filter(F.col("n_docs") >= min_count).toArrow())
    lookup_col, row_id_col, rare_col = (
        unique_column_name(links_df, name) for name in ("found", "row", "more")
    )
    schema = f"n_best bigint, count_sum bigint, rare {_LINKS}"
    scored_df = links_df.withColumn(
        lookup_col, apply_in_batches(lookup.look_up, "links", schema)
    ).drop("links")
    indexed_df = scored_df.withColumn(row_id_col, F.monotonically_increasing_id())
    scored_df = materialize_in_batches(indexed_df, "link-scores", _LINK_BATCH_BYTES)
    scores = {name: F.col(lookup_col)[name] for name in ("n_best", "count_sum")}
    if min_count > 1:
        rare_df = scored_df.select(row_id_col, F.inline(F.col(lookup_col)["rare"]))
        rare_scores = F.struct(
            F.sum(F.when(F.col("is_best"), F.col("n"))).alias("n_best"),
            F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"),
        )
        joined_df = rare_df.join(
            counts_df.filter(F.col("n_docs") < min_count).hint("merge"), "pair"
        )
        scored_df = scored_df.join(
            joined_df.groupBy(row_id_col).agg(rare_scores.alias(rare_col)),
            row_id_col,
            "left",
        )
        scores = {
            name: score + F.zeroifnull(F.col(rare_col)[name])
            for name, score in scores.items()
        }
    return scored_df.withColumns(scores).drop(lookup_col, row_id_col, rare_col)


def _min_common_count(counts_df: DataFrame, max_common: int) -> int:
    """Return the smallest power-of-two ``n_docs`` threshold met by at most ``max_common`` pairs."""
    histogram = counts_df.groupBy(F.length(F.bin("n_docs"))).count().collect()
    histogram.sort(reverse=True)
    running_totals = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (2**bits for (bits, _), n in zip(histogram, running_totals) if n > max_common),
        1,
    )


class _CommonPairLookup:
    """A size-bounded lookup table of pair counts, sorted for binary search within tasks."""

    def __init__(self, counts: pa.Table):
        counts = counts.sort_by("pair")
        self._pairs = np.append(counts["pair"].to_numpy(), np.iinfo(np.int64).max)
        self._n_docs = np.append(counts["n_docs"].to_numpy(), 0)
        self._is_best = np.append(counts["is_best"].to_numpy(), False)

    def look_up(self, links: pa.Array) -> pa.Array:
        entries, bounds = _flatten_lists(links)
        pairs, link_counts = (field.to_numpy() for field in entries.flatten())
        indices = self._pairs.searchsorted(pairs)
        is_rare = self._pairs[indices] != pairs
        indices[is_rare] = -1
        rare_bounds = np.flatnonzero(is_rare).searchsorted(bounds)
        fields = {
            "n_best": Ragged(link_counts * self._is_best[indices], bounds).sums(),
            "count_sum": Ragged(link_counts * self._n_docs[indices], bounds).sums(),
            "rare": Ragged(entries.filter(is_rare), rare_bounds).to_lists(),
        }
        return pa.record_batch(fields).to_struct_array()


def _summarize(texts: pa.Array) -> pa.Array:
    groups, bounds = _flatten_lists(texts)
    a, b = (Ragged.from_lists(groups.field(name)) for name in ("a_ids", "b_ids"))
    fields = {
        "n_a": np.diff(a.bounds[bounds]),
        "n_b": np.diff(b.bounds[bounds]),
        "n_groups": np.diff(bounds),
        "n_links": Ragged(a.lengths() * b.lengths(), bounds).sums(),
        "groups_sha256": _hash_groups(groups, bounds),
        "links": _count_token_pairs(a, b, bounds),
    }
    return pa.record_batch(fields).to_struct_array()


def _flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    rows = Ragged.from_lengths(
        lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows.values, rows.bounds


def _hash_groups(groups: pa.Array, bounds: np.ndarray) -> list[str]:
    id_strings = (
        groups.field(name).cast(pa.list_(pa.string())) for name in ("a_ids", "b_ids")
    )
    group_strings = pc.binary_join_element_wise(
        *(pc.binary_join(ids, ",") for ids in id_strings), "|"
    )
    serialized = Ragged.from_texts(
        pc.binary_join(Ragged(group_strings, bounds).to_lists(), ";")
    )
    return [hashlib.sha256(row).hexdigest() if len(row) else "" for row in serialized]


def _count_token_pairs(a: Ragged, b: Ragged, bounds: np.ndarray) -> pa.Array:
    """Return each text's distinct id pairs and their counts, given the ids of every group.

    Ids are deduplicated within each group before pairing. Long groups come from periodic text, so
    they have few distinct ids.
    """
    (a, a_counts), (b, b_counts) = _count_ids_per_row(a), _count_ids_per_row(b)
    group_indices = a.owners()
    b_lengths = b.lengths()[group_indices]
    b_indices = expand_ranges(b.bounds[group_indices], b_lengths)
    text_a_keys = a.regroup(bounds).owners() << ID_BITS | a.values
    keys = np.repeat(text_a_keys << ID_BITS, b_lengths) | b.values[b_indices]
    order = keys.argsort()
    key_bounds = run_bounds(keys[order])
    pair_counts = Ragged(
        (np.repeat(a_counts, b_lengths) * b_counts[b_indices])[order], key_bounds
    ).sums()
    keys = keys[order[key_bounds[:-1]]]
    entries = pa.record_batch(
        {"pair": keys & 4**ID_BITS - 1, "n": pair_counts}
    ).to_struct_array()
    return Ragged(
        entries, keys.searchsorted(np.arange(len(bounds)) << 2 * ID_BITS)
    ).to_lists()


def _count_ids_per_row(ids: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct ids in each row and their occurrence counts."""
    if ids.values.max(initial=0) >> ID_BITS:
        raise ValueError(f"token ids must fit in {ID_BITS} bits")
    keys = np.sort(ids.owners() << ID_BITS | ids.values)
    is_first = np.diff(keys, prepend=-1) > 0
    distinct_ids = Ragged(keys & 2**ID_BITS - 1, ids.bounds).keep(is_first)
    return distinct_ids, np.diff(np.flatnonzero(is_first), append=len(keys))
