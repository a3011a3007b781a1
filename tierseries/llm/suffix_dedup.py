"""Exact substring deduplication: sort suffixes to remove every byte of a long repeated substring.

1. Documents are packed into compressed blocks, and a position is a (block, offset) pair.
2. Only anchored suffixes need sorting (see ``anchors``), and only those whose core hash occurs at
   least twice. Hashes are just a prefilter; every match is confirmed by comparing bytes.
3. Each block sorts its suffixes, deduplicates them, and partitions them by core into front-coded
   runs. Loser trees merge the runs, over several shuffles if there are many buckets, and the
   longest common prefixes (LCPs) of the merged keys identify the repeated windows.
4. A core that occurs in many different contexts, such as the end of a boilerplate passage, would
   skew its bucket. Its anchored spans are reprocessed with longer cores. In the last pass the core
   is the whole window, which cannot be skewed, so no duplicates are missed.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierseries.llm.anchors import AnchorSettings, find_anchored_spans
from tierseries.llm.columns import row_slices, unique_column_name, with_struct_fields
from tierseries.llm.ragged import Ragged, distinct, run_bounds
from tierseries.llm.suffix_runs import MAX_WINDOW_LENGTH, SuffixRun
from tierseries.scratch import checkpointed
from tierseries.sizing import HARMLESS_ROWS, prepare_join_lookup

# Message kinds passed between sort stages: runs to merge, repeated spans, and skewed spans.
_RUN, _SPAN, _CROWDED = range(3)
_PARCEL = (
    "kind tinyint, task bigint, block bigint, start bigint, stop bigint, body binary"
)
_RESULT = "struct<kept: binary, removed: array<struct<start: bigint, stop: bigint>>>"
_NARROWING = 12


@dataclass(frozen=True)
class SortSettings:
    """Partitioning and skew settings. None of them affects the result.

    A task merges about ``bucket_suffixes`` keys and sends runs to at most ``max_fan_out`` tasks.
    A core is skewed if it occurs in more than ``max_variants`` distinct anchored spans. A core
    estimated to occur in more than ``frequent_stretches`` spans, based on a ``sampled_share``
    fraction of the blocks, is salted rather than shuffled to a single task for counting.
    """

    block_bytes: int = 2**22
    bucket_suffixes: int = 50_000
    max_fan_out: int = 256
    max_variants: int = 8192
    frequent_stretches: int = HARMLESS_ROWS
    sampled_share: float = 1 / 64


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    text: str = "text",
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Add ``removed``, the maximal byte ranges covered by repeats, and ``kept``, the other bytes.

    A repeat is any ``min_bytes``-long window of a text's UTF-8 bytes that also occurs at another
    position, in the same row or a different one. Overlapping matches count, and every occurrence
    is covered, so duplicate rows match each other regardless of their ids. A range may start or
    end inside a multi-byte character.
    """
    result_col = unique_column_name(docs, "repeats")
    result_df = _with_repeats(
        docs, result_col, min_bytes, text, settings, whole_characters=False
    )
    return with_struct_fields(result_df, F.col(result_col)).drop(result_col)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    text: str = "text",
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Remove the ranges found by :func:`find_repeats` from each text, including any partially
    covered characters. All rows are retained, and null texts stay null."""
    result_col = unique_column_name(docs, "repeats")
    result_df = _with_repeats(
        docs, result_col, min_bytes, text, settings, whole_characters=True
    )
    deduped_text = F.when(F.isnotnull(text), F.col(result_col)["kept"].cast("string"))
    return result_df.withColumn(text, deduped_text).drop(result_col)


def _with_repeats(
    docs: DataFrame,
    name: str,
    min_bytes: int,
    text_col: str,
    settings: SortSettings,
    whole_characters: bool,
) -> DataFrame:
    if not 0 < min_bytes <= MAX_WINDOW_LENGTH:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW_LENGTH}")
    renamed_df = docs.toDF(
        *["text" if c == text_col else f"_{i}" for i, c in enumerate(docs.columns)]
    )
    blocks_df = _build_blocks(renamed_df, settings.block_bytes)
    spans_df = _find_repeated_spans(blocks_df, min_bytes, settings)

    def remove_block_repeats(block: pa.Table, spans: pa.Table) -> pa.Table:
        rows = _deserialize_table(block["body"][0])
        texts = Ragged.from_texts(rows["text"].combine_chunks())
        return rows.append_column(
            "result", _remove_spans(texts, spans, whole_characters)
        )

    schema = StructType([*renamed_df.schema, *StructType.fromDDL(f"result {_RESULT}")])
    cogrouped = blocks_df.groupBy("block").cogroup(spans_df.groupBy("block"))
    return cogrouped.applyInArrow(remove_block_repeats, schema).toDF(
        *docs.columns, name
    )


def _build_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows into (``block``, ``body``), checkpointed so positions survive task retries."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(batch["text"], block_bytes):
                yield pa.record_batch({"body": [_serialize_table(batch[row_slice])]})

    packed_df = df.mapInArrow(pack_blocks, "body binary")
    return checkpointed(packed_df.withColumn("block", F.monotonically_increasing_id()))


def _find_repeated_spans(
    blocks_df: DataFrame, window: int, settings: SortSettings
) -> DataFrame:
    """Return (``block``, ``start``, ``stop``) ranges whose union covers exactly the repeats."""
    anchoring = AnchorSettings(window, n_choices=math.ceil(window * 2 / 3))
    span_dfs = []
    while True:
        cores_df = checkpointed(_recurring_cores(blocks_df, anchoring, settings))
        parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(
            parallelism, math.ceil(cores_df.count() / settings.bucket_suffixes)
        )
        merge_sort = _MergeSort.reaching(anchoring, n_buckets, settings.max_fan_out)
        messages_df = checkpointed(merge_sort.run(blocks_df, cores_df))
        span_dfs.append(
            messages_df.filter(F.col("kind") == _SPAN).select("block", "start", "stop")
        )
        skewed_df = messages_df.filter(F.col("kind") == _CROWDED)
        if not skewed_df.count():
            return reduce(DataFrame.union, span_dfs)
        blocks_df = _build_blocks(
            skewed_df.selectExpr("body AS text", "block", "start"), settings.block_bytes
        )
        anchoring = AnchorSettings(window, math.ceil(anchoring.n_choices / _NARROWING))


def _recurring_cores(
    blocks_df: DataFrame, anchoring: AnchorSettings, settings: SortSettings
) -> DataFrame:
    """Return (``block``, ``core``, ``crowded``) for each distinct anchored span whose core repeats.

    A core that is frequent in the sample is known to repeat. The sample also decides whether to
    treat it as skewed, which does not affect correctness. All other cores are counted exactly.
    """

    def count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, body in zip(batch["block"], batch["body"]):
                texts, _ = _decode_block(block_id, body)
                tables = [
                    pa.table({"core": spans.core_hash, "variant": spans.variant})
                    for spans in find_anchored_spans(texts, anchoring)
                ]
                if tables:
                    grouped = pa.concat_tables(tables).group_by(
                        ["core", "variant"], use_threads=False
                    )
                    counts = grouped.aggregate([([], "count_all")])
                    counts = counts.append_column(
                        "block", pa.repeat(block_id, len(counts))
                    )
                    yield from counts.to_batches()

    schema = "core bigint, variant smallint, count_all bigint, block bigint"
    sample_fraction = settings.sampled_share
    has_many_variants = (
        F.count_distinct("variant") > settings.max_variants * sample_fraction
    )
    hot_cores_df = (
        blocks_df.sample(sample_fraction, seed=0)
        .mapInArrow(count_cores, schema)
        .groupBy("core")
        .agg(F.count("*").alias("n_sampled"), has_many_variants.alias("is_varied"))
        .filter(
            F.col("n_sampled") > max(1, settings.frequent_stretches * sample_fraction)
        )
    )
    variant_window = Window.partitionBy("core", "salt").orderBy("variant")
    core_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_skewed = F.coalesce(
        "is_varied", F.max("number").over(core_window) > settings.max_variants
    )
    return (
        blocks_df.mapInArrow(count_cores, schema)
        .join(prepare_join_lookup(hot_cores_df.drop("n_sampled")), "core", "left")
        .withColumn("salt", F.when(F.isnotnull("is_varied"), F.col("block")))
        .repartition("core", "salt")
        .withColumn("total", F.sum("count_all").over(core_window))
        .filter("total > 1 OR salt IS NOT NULL")
        .withColumn("number", F.dense_rank().over(variant_window))
        .select(
            "block",
            "core",
            (is_skewed & F.lit(anchoring.n_choices > 1)).alias("crowded"),
        )
    )


@dataclass(frozen=True)
class _MergeSort:
    """Distributed merge sort that routes each suffix to its core's bucket in ``n_hops`` shuffles.

    Task ids are base-``fan_out`` numbers, and each hop sets one more digit to match the bucket id.
    This keeps runs long and loser trees small regardless of the number of buckets.
    """

    anchoring: AnchorSettings
    fan_out: int
    n_hops: int

    @classmethod
    def reaching(
        cls, anchoring: AnchorSettings, n_buckets: int, max_fan_out: int
    ) -> "_MergeSort":
        n_hops = max(1, math.ceil(math.log(n_buckets, max_fan_out)))
        return cls(anchoring, math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    def run(self, blocks_df: DataFrame, cores_df: DataFrame) -> DataFrame:
        """Run the sort and return messages for the repeated spans and the skewed spans."""

        def sort_block(block: pa.Table, cores: pa.Table) -> pa.Table:
            return self._sort_block(block, cores)

        def make_merge_fn(hop: int):
            def merge_runs(messages: pa.Table) -> pa.Table:
                return self._merge(messages, hop)

            return merge_runs

        cogrouped = blocks_df.groupBy("block").cogroup(cores_df.groupBy("block"))
        messages_df = cogrouped.applyInArrow(sort_block, _PARCEL)
        for hop in range(1, self.n_hops + 1):
            messages_df = messages_df.groupBy("task").applyInArrow(
                make_merge_fn(hop), _PARCEL
            )
        return messages_df

    def _sort_block(self, block: pa.Table, cores: pa.Table) -> pa.Table:
        block_id = block["block"][0]
        texts, origins = _decode_block(block_id, block["body"][0])
        task_id = zlib.crc32(str(block_id).encode()) % self.fan_out**self.n_hops
        hashes = cores["core"].to_numpy()
        is_skewed = cores["crowded"].to_numpy()
        hashes_by_kind = {
            _RUN: distinct(hashes[~is_skewed]),
            _CROWDED: distinct(hashes[is_skewed]),
        }

        spans, chunks_by_kind = [], {}
        for anchored_spans in find_anchored_spans(texts, self.anchoring):
            for kind, kind_hashes in hashes_by_kind.items():
                matched = anchored_spans.take(
                    _isin_sorted(anchored_spans.core_hash, kind_hashes)
                )
                if len(matched.start):
                    rows = texts.bounds.searchsorted(matched.start, "right") - 1
                    starts = origins[rows] + np.outer(
                        matched.start - texts.bounds[rows], [0, 1]
                    )
                    run = SuffixRun.of_stretches(
                        self.anchoring, texts.values, matched, starts
                    )
                    run, duplicate_spans = run.without_copies()
                    spans.append(_merge_overlapping_spans(duplicate_spans))
                    chunks_by_kind.setdefault(kind, []).append((run.keys, run.origins))

        messages = []
        for kind, chunks in chunks_by_kind.items():
            run = SuffixRun.sorted(self.anchoring, *map(np.concatenate, zip(*chunks)))
            run, duplicate_spans = run.without_copies()
            spans.append(duplicate_spans)
            if kind == _RUN:
                messages.append(self._send(run, task_id, hop=1))
            else:
                messages.append(
                    _make_messages(
                        kind, task_id, run.origins.T, run.texts().to_binary()
                    )
                )
        return pa.concat_tables([*messages, _make_span_messages(task_id, spans)])

    def _merge(self, messages: pa.Table, hop: int) -> pa.Table:
        is_run = pc.field("kind") == _RUN
        task_id = messages["task"][0].as_py()
        runs = [_deserialize_table(body) for body in messages.filter(is_run)["body"]]
        if not runs:
            return messages
        run, duplicate_spans = SuffixRun.merged(self.anchoring, runs).without_copies()
        if hop == self.n_hops:
            outgoing = _make_span_messages(task_id, [run.repeated_windows()])
        else:
            outgoing = self._send(run, task_id, hop + 1)
        return pa.concat_tables(
            [
                messages.filter(~is_run),
                _make_span_messages(task_id, [duplicate_spans]),
                outgoing,
            ]
        )

    def _send(self, run: SuffixRun, task_id: int, hop: int) -> pa.Table:
        modulus = self.fan_out**hop
        buckets = np.fromiter(
            map(zlib.crc32, run.keys[:, : self.anchoring.core]), np.int64
        )
        targets = task_id - task_id % modulus + buckets % modulus
        order = np.argsort(targets, kind="stable")
        partitions = Ragged(order, run_bounds(targets[order]))
        bodies = pa.array(
            [_serialize_table(run.take(rows).front_coded()) for rows in partitions],
            pa.binary(),
        )
        return _make_messages(_RUN, distinct(targets), bodies=bodies)


def _make_messages(
    kind: int,
    task_id: int | np.ndarray,
    positions: Sequence[np.ndarray] = (),
    bodies: pa.Array | None = None,
) -> pa.Table:
    """Build messages of one kind. ``positions`` holds a prefix of the block, start, stop columns."""
    n_rows = len(positions[0] if bodies is None else bodies)
    columns = [np.full(n_rows, kind, np.int8), np.full(n_rows, task_id), *positions]
    columns += [pa.nulls(n_rows, pa.int64())] * (3 - len(positions))
    columns.append(pa.nulls(n_rows, pa.binary()) if bodies is None else bodies)
    return pa.table(columns, names=["kind", "task", "block", "start", "stop", "body"])


def _make_span_messages(task_id: int, spans: list[np.ndarray]) -> pa.Table:
    return _make_messages(
        _SPAN,
        task_id,
        _merge_overlapping_spans(np.vstack([np.empty((0, 3), np.int64), *spans])).T,
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (block, start, stop) rows and merge adjacent or overlapping spans."""
    blocks, starts, stops = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    block_offsets = np.cumsum(np.diff(blocks, prepend=-1) != 0) << 40
    max_stops = np.maximum.accumulate(block_offsets + stops)
    is_first = block_offsets + starts > np.append(-1, max_stops)[:-1]
    is_last = np.roll(is_first, -1)
    return np.column_stack(
        [blocks[is_first], starts[is_first], (max_stops - block_offsets)[is_last]]
    )


def _remove_spans(
    texts: Ragged, spans: pa.Table, whole_characters: bool
) -> pa.StructArray:
    spans = np.column_stack(
        [spans[name].to_numpy() for name in ("block", "start", "stop")]
    )
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.bounds] = False
        while (splits_char := is_continuation[spans[:, 1:]]).any():
            spans[:, 1:] += splits_char * [-1, 1]
    lengths = np.diff(
        _merge_overlapping_spans(spans)[:, 1:].ravel(),
        prepend=0,
        append=len(texts.values),
    )
    is_removed = np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    starts, stops = texts.runs(is_removed)
    bounds = starts.searchsorted(texts.bounds)
    offsets = np.repeat(texts.bounds[:-1], np.diff(bounds))
    ranges = pa.StructArray.from_arrays(
        [starts - offsets, stops - offsets], ["start", "stop"]
    )
    removed_ranges = pa.ListArray.from_arrays(bounds.astype(np.int32), ranges)
    kept_bytes = texts.keep(~is_removed).to_binary()
    return pa.StructArray.from_arrays([kept_bytes, removed_ranges], ["kept", "removed"])


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values, "right") > sorted_values.searchsorted(
        values
    )


def _decode_block(block_id: pa.Scalar, body: pa.Scalar) -> tuple[Ragged, np.ndarray]:
    """Return a block's texts and start positions. Reprocessed spans keep their source position."""
    rows = _deserialize_table(body)
    texts = Ragged.from_texts(rows["text"].combine_chunks())
    if "start" in rows.column_names:
        return texts, np.column_stack([rows["block"], rows["start"]])
    return texts, np.column_stack(
        [np.full(len(texts), block_id.as_py()), texts.bounds[:-1]]
    )


def _serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(body: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(body.as_buffer(), options=options).read_all()
