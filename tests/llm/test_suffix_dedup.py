"""Tests for substring deduplication against brute force, under different sort settings."""

import os
import random
import re
from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import repeat_coverage_masks
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierseries.llm import loser_tree, suffix_dedup
from tierseries.llm.suffix_dedup import SortSettings, find_repeats, remove_repeats

MULTI_HOP_SETTINGS = SortSettings(block_bytes=3000, bucket_suffixes=40, max_fan_out=4)
LOW_VARIANT_LIMIT_SETTINGS = SortSettings(block_bytes=20_000, max_variants=2)


def front_coded(keys):
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]
    return [(n, key[n:]) for n, key in zip(prefix_lengths, keys)]


def assert_matches_brute_force(spark, rows, min_bytes, settings):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            doc_id,
            bytes(compress(text, (not covered for covered in mask))),
            [run.span() for run in re.finditer(b"\1+", mask)],
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, repeat_coverage_masks(texts, min_bytes)
        )
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_rows = find_repeats(docs, min_bytes, settings=settings).collect()
    actual = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


@given(
    runs=st.lists(
        st.lists(st.text("ab", min_size=5, max_size=5).map(str.encode)), max_size=9
    )
)
def test_loser_tree_yields_sorted_keys_with_common_prefix_lengths(runs):
    merged = list(
        loser_tree.merge_front_coded([front_coded(sorted(run)) for run in runs])
    )
    keys = sorted(key for run in runs for key in run)
    assert [(n, key[n:]) for _, n, key in merged] == front_coded(keys)
    assert [
        [key for source, _, key in merged if source == i] for i in range(len(runs))
    ] == [sorted(run) for run in runs]


def test_known_prefix_is_not_compared_again(monkeypatch):
    bytes_compared = []
    original_fn = loser_tree._common_prefix

    def spy_common_prefix(left, right, known_len):
        bytes_compared.append(
            (prefix_len := original_fn(left, right, known_len)) - known_len
        )
        return prefix_len

    monkeypatch.setattr(loser_tree, "_common_prefix", spy_common_prefix)
    keys = [b"x" * 1000 + b"%04d" % i for i in range(800)]
    list(loser_tree.merge_front_coded([front_coded(keys[i::8]) for i in range(8)]))
    assert sum(bytes_compared) <= 8 * 1000 + 4 * len(keys)


@pytest.mark.parametrize(
    "settings", [SortSettings(), MULTI_HOP_SETTINGS, LOW_VARIANT_LIMIT_SETTINGS]
)
def test_finds_shared_passages_duplicates_and_periodic_text(spark, settings):
    passage = prose(1, 70)
    below_min_length = "q" + "ab12" * 49 + "zz"
    at_min_length = prose(2).encode().hex()[:200]
    texts = [
        prose(10 + i, i) + passage[i % 7 :] + prose(60 + i, 40 - i) for i in range(40)
    ]
    texts += [
        f"1{below_min_length}2",
        f"3{below_min_length}4",
        f"5{at_min_length}6",
        f"7{at_min_length}8",
    ]
    texts += ["a" * 200, "b" * 201, "be " * 900, prose(3) * 2]
    texts += [
        prose(4)[:150],
        prose(4)[150:300],
        prose(4),
        prose(910, 30_000)[60_000:70_000],
    ]
    texts += ["\0" * 150 + prose(5, 12), prose(5, 12) + "\0" * 150]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 200, settings
    )


@pytest.mark.parametrize(
    "length, settings",
    [(1, SortSettings()), (14, MULTI_HOP_SETTINGS), (21, LOW_VARIANT_LIMIT_SETTINGS)],
)
def test_finds_dense_repeats_in_random_text(scattered, length, settings):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("\0a", [1, 2], k=rng.randint(0, 90))) for _ in range(150)
    ]
    assert_matches_brute_force(
        scattered, list(enumerate([*texts, "z"])), length, settings
    )


def test_common_passage_boundary_is_sorted_with_longer_cores(spark, monkeypatch):
    core_lengths = []
    original_fn = suffix_dedup._recurring_cores

    def spy_recurring_cores(blocks, anchoring, settings):
        core_lengths.append(anchoring.core)
        return original_fn(blocks, anchoring, settings)

    monkeypatch.setattr(suffix_dedup, "_recurring_cores", spy_recurring_cores)
    assert_matches_brute_force(
        spark,
        [(i, prose(0, 60) + prose(i + 1, 60)) for i in range(30)],
        200,
        LOW_VARIANT_LIMIT_SETTINGS,
    )
    assert core_lengths == [67, 189, 200]


def test_passage_in_every_document_is_counted_across_multiple_tasks(
    scattered, monkeypatch
):
    task_counts = []
    original_fn = suffix_dedup._recurring_cores

    def spy_recurring_cores(blocks, anchoring, settings):
        cores_df = original_fn(blocks, anchoring, settings)
        core_tasks = cores_df.select(
            "core", F.spark_partition_id().alias("task")
        ).toPandas()
        stats = core_tasks.groupby("core").task.agg(["size", "nunique"])
        task_counts.extend(stats[stats["size"] >= 30]["nunique"])
        return cores_df

    monkeypatch.setattr(suffix_dedup, "_recurring_cores", spy_recurring_cores)
    settings = SortSettings(
        300, max_variants=20, frequent_stretches=10, sampled_share=0.5
    )
    rows = [(i, prose(i + 1, 20) + prose(0, 60) + prose(i + 50, 20)) for i in range(40)]
    assert_matches_brute_force(scattered, rows, 200, settings)
    assert min(task_counts) > 2


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    rows = [(1, "xé0123456789€y"), (2, "zĩ0123456789₭w"), (3, None), (4, "alone")]
    rows.append((4, "0123456789"))
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "tags", F.expr("map('a', 1)")
    )
    cleaned_df = remove_repeats(docs, min_bytes=10)
    assert cleaned_df.columns == docs.columns
    expected = [(1, "xy"), (2, "zw"), (3, None), (4, "alone"), (4, "")]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "kept", "tags"
    ) == sort_rows((*row, "mine", {"a": 1}) for row in expected)
