"""Pack token ids into fixed-length training sequences and write them as binary matrices.

Best-fit-decreasing packing (Ding et al., 2024) splits a document only if it exceeds the sequence
length, yet needs almost no padding. Each task tokenizes, packs and writes one bounded shard at a
time, so no shuffle is required.
"""

import io
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from tierseries.filesystem import Location
from tierseries.llm.bpe import INDEX_BYTES, BpeTokenizer
from tierseries.llm.columns import rebatch_by_bytes
from tierseries.llm.ragged import Ragged, prefix_sums, expand_ranges
from tierseries.sizing import fan_out
from tierseries.sources.transfer import resolve_file_system, write_file_atomically

_MANIFEST_SCHEMA = "shard string, n_docs bigint, n_tokens bigint, n_sequences bigint"
_SEQUENCES_SCHEMA = """
    shard string, sequence bigint, n_tokens int, doc_ids array<bigint>, doc_offsets array<bigint>,
    cu_seqlens array<int>, input_ids binary, position_ids binary
"""
_PADDING = -1


class Shard(NamedTuple):
    """The arrays stored in one ``.npz`` file.

    ``input_ids`` and ``position_ids`` have one row per sequence. ``cu_seqlens`` holds the segment
    boundaries in the flattened matrix, as variable-length attention expects, and positions restart
    in each segment. ``segment_docs`` and ``segment_offsets`` give each segment's document index and
    starting token offset, or -1 for padding.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    segment_docs: np.ndarray
    segment_offsets: np.ndarray
    doc_ids: np.ndarray
    doc_id_is_null: np.ndarray

    @classmethod
    def pack(
        cls, doc_ids: pa.Array, token_ids: Ragged, seq_len: int, eos_id: int
    ) -> "Shard":
        """Append ``eos_id`` to each document and pack all tokens, padding with ``eos_id``."""
        sizes = token_ids.lengths() + 1
        n_segments = -(-sizes // seq_len)
        doc_indices = np.repeat(np.arange(len(token_ids)), n_segments)
        offsets = expand_ranges(np.zeros_like(n_segments), n_segments) * seq_len
        lengths = np.minimum(sizes[doc_indices] - offsets, seq_len)
        rows, columns = best_fit_decreasing(lengths, seq_len)

        input_ids = np.full((rows.max() + 1, seq_len), eos_id, token_ids.values.dtype)
        position_ids = np.zeros(input_ids.shape, _unsigned_dtype(seq_len))
        positions = np.arange(seq_len)
        doc_tokens = list(token_ids)
        for doc, offset, size, row, column in zip(
            doc_indices, offsets, lengths, rows, columns
        ):
            segment = doc_tokens[doc][offset : offset + size]
            input_ids[row, column : column + len(segment)] = segment
            position_ids[row, column : column + size] = positions[:size]

        used = np.bincount(rows, lengths).astype(np.int64)
        padded_rows = np.flatnonzero(used < seq_len)
        starts = np.append(
            rows * seq_len + columns, padded_rows * seq_len + used[padded_rows]
        )
        order = np.argsort(starts)
        padding = np.full(len(padded_rows), _PADDING)
        return cls(
            input_ids,
            position_ids,
            np.append(starts[order], input_ids.size).astype(np.int32),
            np.append(doc_indices, padding)[order],
            np.append(offsets, padding)[order],
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )

    def to_bytes(self) -> bytes:
        """Serialize to ``.npz``. ``input_ids`` is stored uncompressed; the rest deflate well."""
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, array in self._asdict().items():
                np.save(member := io.BytesIO(), array)
                method = (
                    zipfile.ZIP_STORED
                    if array is self.input_ids
                    else zipfile.ZIP_DEFLATED
                )
                undated_info = zipfile.ZipInfo(f"{name}.npy")
                archive.writestr(
                    undated_info, member.getbuffer(), method, compresslevel=1
                )
        return buffer.getvalue()

    def sequences(self) -> dict[str, pa.Array]:
        """Return columns with one entry per sequence, describing its non-padding segments."""
        n_rows, seq_len = self.input_ids.shape
        non_padding = self.segment_docs != _PADDING
        starts = self.cu_seqlens[:-1][non_padding]
        stops = self.cu_seqlens[1:][non_padding]
        doc_indices = self.segment_docs[non_padding]
        bounds = prefix_sums(np.bincount(starts // seq_len)).astype(np.int32)
        ends = stops - starts // seq_len * seq_len
        doc_ids = pa.array(
            self.doc_ids[doc_indices], mask=self.doc_id_is_null[doc_indices]
        )
        cu_seqlens = Ragged(
            np.insert(ends, bounds[:-1], 0), bounds + np.arange(n_rows + 1)
        )
        row_bounds = np.arange(n_rows + 1) * seq_len
        return {
            "sequence": pa.array(np.arange(n_rows)),
            "n_tokens": pa.array(ends[bounds[1:] - 1]),
            "doc_ids": pa.ListArray.from_arrays(bounds, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                bounds, self.segment_offsets[non_padding]
            ),
            "cu_seqlens": cu_seqlens.to_lists(),
            "input_ids": Ragged(self.input_ids.ravel(), row_bounds).to_binary(),
            "position_ids": Ragged(self.position_ids.ravel(), row_bounds).to_binary(),
        }


def write_packed(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    path: str,
    sequence_length: int = 2048,
    eos_token: str = "<|endoftext|>",
    shard_bytes: int = INDEX_BYTES,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write :class:`Shard` files to a new directory.

    Every token is written exactly once; a null or empty text produces only the EOS token.
    ``doc_id`` is stored as a ``bigint``. Each shard covers ``shard_bytes`` of text, or the rest of
    a partition, and is named by its content hash. Only files listed in the ``manifest`` Parquet
    table are valid. Spark commits it last, so orphaned files from failed tasks are never read.
    """
    root = Location(docs.sparkSession, path).uri()
    eos_id = tokenizer.added_ids[eos_token.encode()]

    def write_shard(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(Ragged.from_texts(batch["text"]))
        ids = Ragged(ids.values.astype(_unsigned_dtype(tokenizer.size)), ids.bounds)
        shard = Shard.pack(batch["doc_id"], ids, sequence_length, eos_id)
        payload = shard.to_bytes()
        name = f"{xxh3_128_hexdigest(payload)}.npz"
        write_file_atomically(*resolve_file_system(f"{root}/shards/{name}"), payload)
        n_docs = len(ids)
        n_tokens = len(ids.values) + len(ids)
        return dict(
            shard=name,
            n_docs=n_docs,
            n_tokens=n_tokens,
            n_sequences=len(shard.input_ids),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", shard_bytes):
            yield pa.RecordBatch.from_pylist([write_shard(batch)])

    Location(docs.sparkSession, f"{path}/shards").create_folder()
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per packed sequence, with its segments' doc ids, offsets and cumulative lengths.

    ``input_ids`` and ``position_ids`` hold the matrix rows as little-endian unsigned integers:
    16-bit, or 32-bit if the vocabulary size or sequence length requires it.
    """
    root = Location(spark, path).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = resolve_file_system(f"{root}/shards")
        for name in (name for batch in batches for name in batch["shard"].to_pylist()):
            with fs.open_input_file(f"{shard_dir}/{name}") as stream:
                shard = Shard(**np.load(stream))
            names = pa.repeat(name, len(shard.input_ids))
            yield pa.record_batch({"shard": names, **shard.sequences()})

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return fan_out(manifest.select("shard"), "shard").mapInArrow(
        read_shards, _SEQUENCES_SCHEMA
    )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin and offset, placing the largest first in the fullest bin that fits.

    Equal-sized items keep their input order. Ties between bins go to the most recently used one.
    """
    assignments = np.empty((len(sizes), 2), np.int64)
    open_bins, n_bins = _OpenBins(capacity), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        assignments[item] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.put(bin_id, free_space - size)
    return assignments.T


class _OpenBins:
    """Open bins indexed by free space. A segment tree stores the maximum free space under each
    node, so a lookup takes O(log capacity) time regardless of the number of bins."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(bin_id, free_space)``, or None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._n_leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        tree = self._most_room
        tree[node] = free_space if self._bins[free_space] else 0
        while node := node >> 1:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _unsigned_dtype(n_values: int) -> np.dtype:
    return np.dtype("<u2" if n_values <= 2**16 else "<u4")
