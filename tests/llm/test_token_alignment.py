"""Test token alignment against a reference that runs both tokenizer libraries on full texts."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import get_query_plan
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierseries.llm import queries, token_alignment
from tierseries.llm.bpe import DEFAULT_VOCABULARY
from tierseries.llm.ragged import Ragged
from tierseries.llm.token_alignment import (
    count_links,
    add_token_links,
    score_links,
    align_token_groups,
)
from tierseries.llm.token_spans import DEFAULT_PIECE_MODEL, TokenizerPair
from tierseries.scratch import stage_to_parquet

METRIC_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)

# Synthetic fragments that the vocabularies tokenize differently: assorted whitespace, characters
# that are split into bytes, special token strings, and the SentencePiece whitespace marker.
FRAGMENTS = [
    *" \n\r\t\0\x1c\x85\xa0\u180e\u2003\u2028\u3000\ufeff\ufffd\u2581aéß台😀𒀀7.;'",
    *["  ", "the", "'s", "2024", "<|endoftext|>", "<s>", "<unk>", "<0x0A>"],
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair()


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference function that derives ``(end, a_ids, b_ids)`` groups from token bytes."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_VOCABULARY}")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{DEFAULT_PIECE_MODEL}"
    )
    non_printable = [*range(33), *range(127, 161), 173]

    def decode_a(token_id):
        return bytes(
            x if x < 256 else non_printable[x - 256]
            for x in map(ord, tokenizer_a.id_to_token(token_id))
        )

    def decode_b(token_id):
        piece = tokenizer_b.id_to_piece(token_id).replace("\u2581", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    def compute_groups(text):
        if not text:
            return []
        ids_by_end = []
        for ids, decode in (
            (tokenizer_a.encode(" " + text).ids, decode_a),
            (tokenizer_b.encode(text), decode_b),
        ):
            token_bytes = list(map(decode, ids))
            if b"".join(token_bytes) != f" {text}".encode():
                return []
            ids_by_end.append(dict(zip(accumulate(map(len, token_bytes)), ids)))
        boundaries = sorted(ids_by_end[0].keys() & ids_by_end[1].keys())
        return [
            (
                end - 1,
                *(
                    [ids[n] for n in range(start + 1, end + 1) if n in ids]
                    for ids in ids_by_end
                ),
            )
            for start, end in zip([0, *boundaries], boundaries)
        ]

    return compute_groups


def reference_metrics(groups_per_doc):
    links_per_doc = [
        [link for _, a, b in groups for link in product(a, b)]
        for groups in groups_per_doc
    ]
    counts = Counter(link for links in links_per_doc for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for groups, links in zip(groups_per_doc, links_per_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in x[1:]) for x in groups
        )
        yield (
            *(sum(len(group[side]) for group in groups) for side in (1, 2)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def aligned(tokenizers, texts):
    chunks = tokenizers.align(Ragged.from_texts(pa.array(texts, pa.string())))
    return [
        [tuple(x.values()) for x in groups]
        for chunk in chunks
        for groups in chunk.to_pylist()
    ]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=30
    )
)
def test_per_word_alignment_matches_full_text_alignment(
    tokenizers, plain_groups, texts
):
    assert aligned(tokenizers, texts) == list(map(plain_groups, texts))


def test_aligns_all_space_separated_fragment_pairs(tokenizers, plain_groups):
    texts = [
        f"x{left} {right}{end}"
        for left, right, end in product(FRAGMENTS, FRAGMENTS, " y")
    ]
    assert aligned(tokenizers, texts) == list(map(plain_groups, texts))


@pytest.mark.parametrize("texts", [[], [None], ["", None], [" "], ["a\u2581b"]])
def test_aligns_empty_and_minimal_batches(tokenizers, plain_groups, texts):
    assert aligned(tokenizers, texts) == list(map(plain_groups, texts))


def test_spans_within_multibyte_character_are_refined_to_byte_offsets(tokenizers):
    text = Ragged.from_texts(pa.array([" a𒀀b"]))
    for vocabulary in (tokenizers.a, tokenizers.b):
        spans = vocabulary.spans(text)
        byte_lengths = vocabulary.spellings.lengths()
        assert (
            spans.ends[spans.is_firm].tolist() == [2, 6, 7] and not spans.is_firm.all()
        )
        assert (
            spans.refined_ends(byte_lengths).tolist()
            == byte_lengths[spans.ids].cumsum().tolist()
        )


def test_unrefined_spans_match_sentencepiece_proto(tokenizers):
    pytest.importorskip("google.protobuf")
    model = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_PIECE_MODEL}"
    )
    text = "".join(FRAGMENTS)
    spans = tokenizers.b.spans(Ragged.from_texts(pa.array([f" {text}"])))
    pieces = model.encode(text, return_type="proto").pieces
    assert list(zip(spans.ids, spans.ends)) == [
        (piece.id, piece.end + 1) for piece in pieces
    ]


def test_rejects_vocabulary_that_drops_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_align_token_groups_returns_groups_column(spark, tokenizers, plain_groups):
    texts = ["naïve 𒀀 tokenizers", None]
    actual = (
        documents(spark, texts).select(align_token_groups("text", tokenizers)).collect()
    )
    assert [list(map(tuple, row[0])) for row in actual] == list(
        map(plain_groups, texts)
    )


@pytest.mark.parametrize("max_common", [2**20, 40, 0])
def test_edge_case_metrics_match_reference(
    scattered, tokenizers, plain_groups, monkeypatch, max_common
):
    monkeypatch.setattr(token_alignment, "_SLICE_BYTES", 2**12)
    rows = [
        *make_edge_case_rows(),
        (1, "x" + "ab" * 400),
        (2, "lost\u2581text"),
        (3, prose(3)),
        (4, prose(3)),
    ]
    docs_df = with_conflicting_columns(documents(scattered, rows).repartition(3))
    linked_df = stage_to_parquet(
        add_token_links(docs_df, align_token_groups("text", tokenizers)), "linked"
    )
    scored_df = score_links(linked_df, count_links(linked_df), max_common)

    expected_metrics = reference_metrics([plain_groups(text) for _, text in rows])
    expected = [
        (doc_id, "mine", *metrics)
        for (doc_id, _), metrics in zip(rows, expected_metrics)
    ]
    assert collect_sorted_rows(
        scored_df, "doc_id", "row", *METRIC_COLUMNS
    ) == sort_rows(expected)
    assert set(scored_df.columns) == {*docs_df.columns, *METRIC_COLUMNS}


def test_large_group_is_counted_without_materializing_links(spark):
    ids_expr = "array_repeat(7, 100000) AS a_ids, flatten(array_repeat(array(1, 2), 100000)) AS b_ids"
    groups_df = spark.range(2).selectExpr(
        f"array(struct(0 AS end, {ids_expr})) AS groups"
    )
    linked_df = add_token_links(groups_df, "groups").drop("groups")
    counts_df = count_links(linked_df)
    assert collect_sorted_rows(counts_df.drop("pair")) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
    ]
    scores = collect_sorted_rows(
        score_links(linked_df, counts_df), "n_links", "n_best", "count_sum"
    )
    assert scores == [(2 * 10**10, 2 * 10**10, 4 * 10**10)] * 2


def test_link_lookup_arrow_batch_size_is_bounded(spark, monkeypatch):
    def report_batch_size(_, links):
        n_bytes = links.values.nbytes
        return pa.array(
            [{"n_best": n_bytes, "count_sum": 0, "rare": []}] * len(links), result_type
        )

    rare_type = pa.list_(pa.struct({"pair": pa.int64(), "n": pa.int64()}))
    result_type = pa.struct(
        {"n_best": pa.int64(), "count_sum": pa.int64(), "rare": rare_type}
    )
    monkeypatch.setattr(token_alignment._CommonPairLookup, "look_up", report_batch_size)
    links_expr = (
        "transform(sequence(id, id + 999), pair -> struct(pair, 1L AS n)) AS links"
    )
    linked_df = spark.range(0, 1000, 1, 1).selectExpr(links_expr)
    batch_sizes = [
        row.n_best for row in score_links(linked_df, count_links(linked_df)).collect()
    ]
    assert len(batch_sizes) == 1000 and max(batch_sizes) < 3 * 2**20


def test_alignment_and_linking_use_one_arrow_eval_without_shuffle(spark, tokenizers):
    plan = get_query_plan(
        add_token_links(documents(spark, ["a"]), align_token_groups("text", tokenizers))
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_tokenizer_links_query_matches_reference(spark, plain_groups):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = (
        queries.tokenizer_links(spark, data_dir)
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS)
        .collect()
    )
    assert list(map(tuple, actual)) == list(
        reference_metrics(list(map(plain_groups, texts)))
    )
