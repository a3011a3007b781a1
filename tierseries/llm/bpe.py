"""Byte-level BPE encoding and decoding with a given vocabulary.

Merges are vectorized rather than applied word by word. Each task deduplicates the pre-tokenized
pieces of its partition, one batch at a time, and builds an inverted index from mergeable pairs to
their positions. It then applies the merges in ascending rank order, each at all of its positions at
once, and indexes the newly created pairs. No shuffle is required.
"""

import hashlib
import heapq
import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.llm.columns import apply_in_batches, with_struct_fields
from tierseries.llm.pieces import PreTokenizer
from tierseries.llm.ragged import Ragged, dictionary_encode_pieces, run_bounds

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes of text per pair index. Larger values mean fewer pieces are merged again in another batch.
INDEX_BYTES = 2**24

_CHUNK_BYTES = 2**18
_CHUNK_IDS = 2**16
_DELETED = -1


class BpeTokenizer:
    """A byte-level BPE tokenizer built from parsed JSON in the ``tokenizers`` library's format."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.added_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        self.size = max([*vocab.values(), *self.added_ids.values()]) + 1

        to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            idx: token.translate(to_latin1).encode("latin-1")
            for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: content for content, idx in self.added_ids.items()}
        token_bytes = [id_to_bytes.get(idx, b"") for idx in range(self.size)]
        self._spellings = Ragged.from_texts(pa.array(token_bytes))
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._splitter = PreTokenizer(self.added_ids)

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merges = _MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode valid UTF-8 texts as token ids. Added tokens in the text map to their own ids."""
        indices, pieces = dictionary_encode_pieces(
            map(self._splitter.split, texts.parts(_CHUNK_BYTES))
        )
        return expand_values(indices, self._merge(pieces))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode id lists to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        texts = []
        for chunk in ids.parts(_CHUNK_IDS):
            valid_ids = chunk.keep((chunk.values >= 0) & (chunk.values < self.size))
            text_bytes = self._spellings.take(valid_ids.values.astype(np.intp)).regroup(
                valid_ids.bounds
            )
            texts += [str(text.data, "utf-8", "replace") for text in text_bytes]
        return texts

    def _merge(self, pieces: pa.Array) -> Ragged:
        raw = Ragged.from_texts(pieces)
        symbols = self._byte_ids[raw.values]
        for content, token_id in self.added_ids.items():
            if (row := pieces.index(content).as_py()) >= 0:
                symbols[raw.bounds[row] : raw.bounds[row + 1]] = _DELETED
                symbols[raw.bounds[row]] = token_id
        symbols = _PairIndex(Ragged(symbols, raw.bounds), self._merges).merge_all()
        return Ragged(symbols, raw.bounds).keep(symbols != _DELETED)


def load_tokenizer(path: str | None = None) -> BpeTokenizer:
    """Load a tokenizer from a local file, by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
    return _read_tokenizer(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def encode(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids, without truncation, padding or inserted special tokens.

    Null or empty text produces an empty list. Invalid UTF-8 bytes are treated as U+FFFD.
    """

    def bpe_encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(Ragged.from_texts(texts)).to_lists()

    ids = apply_in_batches(
        bpe_encode, F.make_valid_utf8(text_col), "array<int>", INDEX_BYTES
    )
    return df.withColumn(output_col, ids)


def decode(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each id list, including special tokens.

    A null list decodes to an empty string. Null or unknown ids are skipped.
    """

    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(tokenizer.decode(Ragged.from_lists(id_lists)), pa.string())

    return df.withColumn(output_col, apply_in_batches(bpe_decode, ids_col, "string"))


def round_trip(
    df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in a single Python worker to save memory.

    Adds ``ids``, ``decoded`` and ``ids_sha256``. The last is a checksum of the ids as little-endian
    unsigned 32-bit integers, which a training job can use to verify its input.
    """

    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(Ragged.from_texts(texts))
        digests = [hashlib.sha256(row.astype("<u4")).hexdigest() for row in ids]
        fields = [ids.to_lists(), tokenizer.decode(ids), digests]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded", "ids_sha256"])

    schema = "struct<ids: array<int>, decoded: string, ids_sha256: string>"
    return with_struct_fields(
        df,
        apply_in_batches(
            bpe_round_trip, F.make_valid_utf8(text_col), schema, INDEX_BYTES
        ),
    )


def expand_values(indices: Ragged, lookup: Ragged) -> Ragged:
    """Replace each value in ``indices`` with the contents of the corresponding ``lookup`` row."""
    chunks = [
        lookup.take(chunk.values).regroup(chunk.bounds)
        for chunk in indices.parts(_CHUNK_IDS)
    ]
    return Ragged.stacked([Ragged.from_lengths(lookup.values[:0], []), *chunks])


class _MergeRules:
    """BPE merge rules as ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        pairs = _encode_pairs(self.rules[:, 0], self.rules[:, 1])
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1)

    def ranks_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the merge rank of each encoded pair, or -1 if it has no merge rule."""
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


class _PairIndex:
    """Pieces as doubly linked lists of symbols, with an index from merge rank to pair positions.

    Positions invalidated by an adjacent merge stay in the index and are filtered out lazily when
    their rank is processed. A shared sentinel node terminates both ends of every piece.
    """

    def __init__(self, pieces: Ragged, merges: _MergeRules):
        sentinel = len(pieces.values)
        self._merges = merges
        self._symbols = np.append(pieces.values, np.int32(_DELETED))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[pieces.bounds - 1] = sentinel
        self._previous[pieces.bounds] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel, _CHUNK_BYTES):
            self._index(np.arange(start, min(start + _CHUNK_BYTES, sentinel)))

    def merge_all(self) -> np.ndarray:
        """Apply merges until none remain and return the symbol at each position."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols[:-1]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
        positions = positions[self._symbols.take(positions) == left]
        positions = positions[self._symbols.take(self._next.take(positions)) == right]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next.take(positions)
        successors = self._next.take(right_positions)
        self._symbols[positions] = merged
        self._symbols[right_positions] = _DELETED
        self._next[positions] = successors
        self._previous[successors] = positions
        self._index(np.concatenate([self._previous.take(positions), positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _index(self, positions: np.ndarray) -> None:
        left = self._symbols.take(positions)
        right = self._symbols.take(self._next.take(positions))
        # A 16-bit hash allows a linear-time radix sort. Collisions only produce shorter runs.
        order = (left * 257 + right).astype(np.uint16).argsort(kind="stable")
        positions = positions.take(order).astype(np.int32)
        pairs = _encode_pairs(left, right).take(order)
        bounds = run_bounds(pairs)
        ranks = self._merges.ranks_of(pairs[bounds[:-1]])
        mergeable = np.flatnonzero(ranks >= 0)
        for rank, start, end in zip(
            *(x[mergeable].tolist() for x in (ranks, bounds, bounds[1:]))
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


@lru_cache(maxsize=4)
def _read_tokenizer(path: str) -> BpeTokenizer:
    return BpeTokenizer(json.loads(Path(path).read_bytes()))


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
