"""Tests for the named corpus queries and pipeline on sample data, edge cases and empty tables."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tierseries.llm import queries
from tierseries.llm.mixing import MixSettings, SourceMix
from tierseries.llm.packing import read_packed, write_packed
from tierseries.llm.quality_rules import filter_by_rules
from tierseries.llm.simhash import drop_near_duplicates
from tierseries.llm.suffix_dedup import remove_repeats
from tierseries.scratch import stage_to_parquet

QUERIES = [
    queries.language_model_scores,
    corpus_pipeline.run,
    queries.simhash_groups,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.embedding_groups,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.source_mix_usage,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.tokenizer_links,
    queries.url_verdicts,
    queries.filter_interactions,
]


def run_all_queries(spark, data_dir):
    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in QUERIES}


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    futures = run_all_queries(spark, sample_dir)
    return cache(lambda query: futures[query].result())


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.rule_verdicts, queries.BASE_RULE_COUNTS_SQL),
        (queries.language_model_scores, queries.UNIGRAM_SCORES_SQL),
    ],
    ids=["rules", "unigrams"],
)
def test_counts_match_reference_sql(result, docs, query, sql):
    held_out_ids = [i for i in docs["doc_id"].to_pylist() if get_fold(i, 7) == 2]
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result(query).select(expected.column_names), expected)


def test_fingerprints_are_hex_encoded(result, docs):
    actual = result(queries.simhash_groups).sort_by("doc_id")["fingerprint"].to_pylist()
    assert actual[:60] == [
        f"{brute_force.simhash(x):016x}" for x in docs["text"][:60].to_pylist()
    ]


def test_token_digests_match_library_tokenizer(result, docs, library_tokenizer):
    texts = docs["text"].to_pylist()
    token_ids = [
        np.array(encoding.ids, "<u4")
        for encoding in library_tokenizer.encode_batch(texts)
    ]
    assert result(queries.bpe_round_trip).sort_by("doc_id").to_pydict() == {
        "doc_id": docs["doc_id"].to_pylist(),
        "n_tokens": list(map(len, token_ids)),
        "ids_sha256": list(map(digest, token_ids)),
        "decoded_sha256": [digest(text.encode()) for text in texts],
    }
    n_packed = sum(result(queries.packed_sequences)["n_tokens"].to_pylist())
    assert n_packed == sum(map(len, token_ids)) + len(token_ids)


def test_repeated_passages_match_brute_force(result, docs):
    texts = [text.encode() for text in docs["text"].to_pylist()]
    actual = (
        result(queries.repeated_passages)
        .sort_by("doc_id")
        .drop_columns("doc_id")
        .to_pylist()
    )
    masks = brute_force.repeat_coverage_masks(texts, 200)
    for row, text, mask in zip(actual, texts, masks, strict=True):
        retained_bytes = np.frombuffer(text, np.uint8)[np.array(mask) == 0]
        expected = (
            len(text),
            sum(mask),
            (b"\0" + mask).count(b"\0\1"),
            digest(retained_bytes),
        )
        assert tuple(row.values()) == expected


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_held_out_accuracy(result, sample_dir, query, label, least):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scored = result(query).to_pandas()
    assert scored.held_out.tolist() == [get_fold(i, 5) == 0 for i in scored.doc_id]
    test_set = scored[scored.held_out].merge(labels)
    assert (test_set.predicted == test_set[label]).mean() >= least


def test_held_out_toxicity_recall_and_precision(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.1")
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    scored = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    test_set = scored.query("held_out").merge(labels)
    true_positives = (test_set.predicted * test_set.toxic).sum()
    assert (
        true_positives >= 0.85 * test_set.toxic.sum()
        and true_positives >= 0.98 * test_set.predicted.sum()
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, result, docs, tmp_path, query
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labels.loc[[get_fold(i, 5) == 0 for i in labels.doc_id], ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(docs, tmp_path / "documents.parquet")
    runs = (query(spark, str(tmp_path)).toArrow(), result(query))
    flipped, original = (run.sort_by("doc_id")["score"].to_pylist() for run in runs)
    assert flipped == pytest.approx(original, abs=1e-12)


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_score_at_threshold_is_predicted_positive(spark, threshold):
    rows = [(1, math.nextafter(threshold, 0)), (2, threshold)]
    scored_df = spark.createDataFrame(rows, "doc_id bigint, score double")
    predictions = scored_df.select(queries._prediction_columns(threshold)).collect()
    assert [row.predicted for row in predictions] == [0, 1]


def test_text_longer_than_any_slice_is_not_truncated(
    spark, library_tokenizer, tmp_path
):
    # The suffix is a made-up insult surrounded by junk characters.
    long_text = prose(0, 90_000)
    suffix = "\nZORBLAX!! $$$ " * 3
    texts = [prose(i, 30) + suffix * (i % 2) for i in range(1, 61)] + [
        long_text,
        long_text + suffix,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(60).selectExpr(
        "id AS doc_id", "id % 2 AS quality", "1 - id % 2 AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    def get_last_two_rows(query):
        return query(spark, str(tmp_path)).toArrow().sort_by("doc_id").to_pylist()[-2:]

    model_queries = (
        queries.language_model_scores,
        queries.quality_scores,
        queries.toxicity_scores,
    )
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            get_last_two_rows,
            [*model_queries, queries.simhash_groups, queries.bpe_round_trip],
        )
    lm, quality, toxicity, simhash, bpe = results
    assert simhash[1]["fingerprint"] == f"{brute_force.simhash(texts[-1]):016x}"
    assert bpe[1]["ids_sha256"] == digest(
        np.array(library_tokenizer.encode(texts[-1]).ids, "<u4")
    )
    assert (
        quality[1]["bad_lines"][-1] + 1
        == quality[1]["n_lines"]
        == quality[0]["n_lines"] + 3
    )
    assert lm[1]["n_tokens"] == 90_007 and lm[1]["score"] < lm[0]["score"]
    assert toxicity[1]["score"] > toxicity[0]["score"]


def test_language_model_scores_high_quality_held_out_texts_higher(result, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scored = (
        result(queries.language_model_scores)
        .to_pandas()
        .query("held_out")
        .merge(labels)
    )
    bad_median, good_median = (
        (scored.score / scored.n_tokens).groupby(scored.quality).median()
    )
    assert (
        good_median > bad_median and scored.score.sum() / scored.n_subwords.sum() > -2.1
    )


def test_empty_tables_give_empty_results(spark, sample_dir, result, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    for query, future in run_all_queries(spark, str(tmp_path)).items():
        actual = future.result()
        assert (
            actual.num_rows == 0 and actual.schema.types == result(query).schema.types
        )


def test_each_stage_processes_previous_stage_output(spark):
    passage = prose(1, 80)
    input_texts = {1: prose(2), 2: prose(2).replace(" ", "  "), 3: "spam " * 80}
    input_texts |= {4: f"{prose(3)}A{passage}", 5: f"{passage}B{prose(4)}", 6: passage}
    rows = [*input_texts.items(), *make_edge_case_rows(), (7, prose(5), None)]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage_to_parquet(stage(spark, docs, ""), name)
        assert docs.columns == columns or name == "bpe"
        outputs.append(docs.collect())

    filtered, deduped, cleaned, mixed, encoded = (
        Counter(x.doc_id for x in rows) for rows in outputs
    )
    assert filtered == Counter([1, 2, 4, 5, 6, 7, 910, 911, 911, 912, 912, None])
    assert deduped == filtered - Counter([2, 911]) and cleaned == deduped - Counter([6])
    texts = {row.doc_id: (row.text, row.n_chars) for row in outputs[2]}
    assert texts[4] == (f"{prose(3)}A", len(prose(3)) + 1) and texts[1][0] == prose(2)
    assert mixed == encoded and set(mixed) == set(cleaned) and mixed[7] == 2
    assert {x.decoded_sha256 for x in outputs[4]} == {
        digest(x.text.encode()) for x in outputs[2]
    }


def test_chained_operators_write_packed_files(
    spark, tokenizer, library_tokenizer, tmp_path
):
    book, page = prose(1), prose(2)
    rows = [(1, book, "books"), (2, book), (3, page), (4, "spam " * 80)]
    filtered_df = stage_to_parquet(filter_by_rules(documents(spark, rows)), "clean")
    deduped_df = stage_to_parquet(
        remove_repeats(drop_near_duplicates(filtered_df), min_bytes=200), "unique"
    )
    mix = SourceMix(
        deduped_df, {"books": 3, "web": 1}, MixSettings(budget=1.5, max_epochs=2)
    )
    write_packed(mix.rows(), tokenizer, output_dir := str(tmp_path / "packed"))

    expected = sum(
        len(library_tokenizer.encode(text).ids) + 1 for text in (book, book, page)
    )
    assert read_packed(spark, output_dir).agg(F.sum("n_tokens")).first()[0] == expected
