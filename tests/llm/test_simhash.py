"""Tests for SimHash groups, Golay LSH keys and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.builders import get_query_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierseries.llm.components import with_components
from tierseries.llm.golay import bit_patterns, codeword_index, lsh_keys
from tierseries.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    assert set(np.bincount(codeword_index(np.arange(2**23)))) == {2**11}
    assert not codeword_index(np.array(bit_patterns(23, 3))).any()


@pytest.mark.parametrize("distance", range(5))
def test_close_fingerprints_always_share_an_lsh_key(distance):
    rng = np.random.default_rng(distance)
    bit_flips = np.resize(
        rng.permutation(to_signed_int64(bit_patterns(64, distance))), 8000
    )
    fingerprints = rng.integers(-(2**63), 2**63, len(bit_flips))
    for keys, flipped_keys in zip(
        lsh_keys(fingerprints, distance), lsh_keys(fingerprints ^ bit_flips, distance)
    ):
        assert set(keys.tolist()) & set(flipped_keys.tolist())


def test_unrelated_fingerprints_share_no_lsh_key():
    keys = lsh_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000), 2)
    assert len(set(keys.values.tolist())) == len(keys.values) <= 33 * len(keys)


@pytest.mark.parametrize("bucket_size", [1, 6, 10**6])
def test_finds_all_close_pairs_in_oversized_buckets(spark, bucket_size):
    rng = random.Random(1)
    bit_masks = [1 << bit for bit in (0, 5, 21, 22, 30, 42, 43, 50, 63)]
    fingerprints = {
        0xABCDEF ^ sum(rng.sample(bit_masks, rng.randint(0, 6))) for _ in range(150)
    }
    df = spark.createDataFrame(
        [(int(x),) for x in to_signed_int64(list(fingerprints))], "bits bigint"
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    expected = {tuple(sorted(to_signed_int64(pair).tolist())) for pair in close_pairs}
    assert set(collect_sorted_rows(find_close_pairs(df, 2, bucket_size))) == expected


def test_connected_components_of_path_star_and_isolated_nodes(scattered):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, i) for i in range(101, 160)]
        + [(200, 200)]
    )
    nodes_df = scattered.range(201).selectExpr("id AS node", "1000 - id AS least_id")
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        edges_df = scattered.createDataFrame(edges, "a bigint, b bigint").repartition(4)
        actual = dict(
            collect_sorted_rows(
                with_components(nodes_df, edges_df, slice_rows=7),
                "node",
                "component_id",
            )
        )
    finally:
        scattered.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    max_reachable = [
        40 if i <= 40 else 159 if 100 <= i < 160 else i for i in range(201)
    ]
    assert actual == {i: 1000 - node for i, node in enumerate(max_reachable)}


def test_groups_match_brute_force(spark):
    variants = [
        (i, prose(1, 400) + " tail" * (i % 4) + f" x{i}" * (i % 3)) for i in range(40)
    ]
    rows = [
        *variants,
        (50, prose(2)),
        (51, prose(2).replace("the", "THE\t")),
        *make_edge_case_rows(),
    ]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    groups = brute_force.min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    result = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(result) == sort_rows(
        zip(ids, to_signed_int64(fingerprints).tolist(), groups)
    )
    assert len({bits for bits, group in zip(fingerprints, groups) if group == 0}) > 3


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(7, text_c), (7, text_d), (9, None), (8, " ")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(3, text_a), (None, text_b), (7, text_c), (7, text_d), (8, " ")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_deduplication_shuffles_text_column_once(scattered):
    plan = get_query_plan(drop_near_duplicates(documents(scattered, [prose(1)] * 2)))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum("first" in columns or "text," in columns for columns in shuffle_inputs) == 1
    )
