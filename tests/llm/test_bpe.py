"""Test BPE against the tokenizers library, and sequence packing with exact round trips."""

import json
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tierseries.llm.bpe import BpeTokenizer, decode, encode
from tierseries.llm.packing import best_fit_decreasing, read_packed, write_packed
from tierseries.llm.ragged import Ragged

END_TOKEN_ID = 50256
FRAGMENTS = [
    *"'stdaé1²! \n\t\x85\x1c \0😀",
    "re",
    "ll",
    "'ve",
    "  ",
    "<|endoftext|>",
    "<|",
    "aaaa",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=8))
def test_encode_matches_tokenizers_library(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(Ragged.from_texts(pa.array(texts, pa.string())))
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.tolist() for row in ids] == [encoding.ids for encoding in expected]
    assert tokenizer.decode(ids) == texts


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, END_TOKEN_ID + 50)))
def test_decode_matches_tokenizers_library(tokenizer, library_tokenizer, ids):
    rows = Ragged.from_lengths(np.array(ids, np.int32), [len(ids)])
    assert tokenizer.decode(rows) == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_edge_case_rows_round_trip(spark, tokenizer, library_tokenizer):
    rows = [*make_edge_case_rows(), (1, "a" * 20_001), (2, "ab" * 5000 + " " * 999)]
    docs = with_conflicting_columns(documents(spark, rows))
    result = decode(encode(docs, tokenizer), tokenizer).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row.key) == (row.text or "", "mine")


def test_replaces_invalid_utf8_and_skips_invalid_token_ids(spark, tokenizer):
    # Deliberately corrupted input: an invalid UTF-8 byte, and null or out-of-vocabulary ids.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        decode(encode(invalid_utf8_df, tokenizer), tokenizer).first().decoded == "a�b"
    )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in decode(invalid_ids_df, tokenizer).collect()] == [
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer_definition(library_tokenizer):
    definition = json.loads(library_tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(definition)


@given(sizes=st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_decreasing_matches_brute_force(sizes):
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 20) - size)
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(20 - np.bincount(bins, sizes)) == sorted(free_capacities)
    slots = [
        (b, start + i)
        for b, start, size in zip(bins, offsets, sizes)
        for i in range(size)
    ]
    assert len(set(slots)) == sum(sizes) and all(position < 20 for _, position in slots)


def test_packed_files_contain_every_token_exactly_once(
    spark, tokenizer, library_tokenizer, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *[(i, prose(i, random.Random(i).randint(1, 90))) for i in range(200)],
    ]
    output_dir = tmp_path / "packed tokens"
    docs = with_conflicting_columns(documents(spark, rows))
    write_packed(
        docs, tokenizer, str(output_dir), sequence_length=128, shard_bytes=30_000
    )
    shard_paths = list((output_dir / "shards").glob("*.npz"))
    (output_dir / "shards" / "of-a-lost-task.npz").write_bytes(b"")

    chunk_counts = Counter()
    sequences = read_packed(spark, str(output_dir)).collect()
    for row in sequences:
        ids, positions = (
            np.frombuffer(x, "<u2") for x in (row.input_ids, row.position_ids)
        )
        assert len(ids) == 128 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens :] == END_TOKEN_ID).all()
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            chunk_counts[doc_id, offset, tuple(ids[start:end].tolist())] += 1
    tokenized_docs = [
        (doc_id, library_tokenizer.encode(text or "").ids + [END_TOKEN_ID])
        for doc_id, text in rows
    ]
    assert chunk_counts == Counter(
        (doc_id, i, tuple(ids[i : i + 128]))
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 128)
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * 128 * len(sequences)

    for shard in map(np.load, shard_paths):
        bounds = shard["cu_seqlens"]
        positions = shard["position_ids"].ravel()
        assert (
            bounds[-1] == shard["input_ids"].size and not positions[bounds[:-1]].any()
        )
    assert len(shard_paths) > 2


def test_shards_are_independent_of_arrow_batch_size(spark, tokenizer, tmp_path):
    def build_shards(batch_size):
        session = spark.newSession()
        output_dir = tmp_path / str(batch_size)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        docs = documents(session, [prose(i, 20) for i in range(100)] + [None]).coalesce(
            1
        )
        write_packed(
            docs, tokenizer, str(output_dir), sequence_length=256, shard_bytes=5000
        )
        return {
            path.name: path.read_bytes() for path in (output_dir / "shards").iterdir()
        }

    single_batch_shards = build_shards(10_000)
    assert len(single_batch_shards) == 3 and build_shards(3) == single_batch_shards
