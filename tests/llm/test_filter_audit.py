"""Tests for the filter order audit, compared with a simulation of every filter cascade."""

import random
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierseries.llm import queries
from tierseries.llm.filter_audit import audit_filter_orders, find_failures


def run_cascades(docs, filter_names):
    """Simulate every filter order on ``docs``, a list of (failed filters, is_precious) pairs."""
    rows = []
    for order in permutations(filter_names):
        remaining = docs
        for step, name in enumerate(order, 1):
            removed = [
                is_precious for failed, is_precious in remaining if name in failed
            ]
            remaining = [doc for doc in remaining if name not in doc[0]]
            n_redundant = sum(name in failed for failed, _ in docs) - len(removed)
            n_unique = sum(failed == {name} for failed, _ in docs)
            metrics = (
                len(remaining),
                len(removed),
                n_redundant,
                n_unique,
                sum(map(bool, removed)),
            )
            rows.append((">".join(order), step, name, *metrics))
    return [
        (*row, sum(other[4] for other in rows if other[2] == row[2])) for row in rows
    ]


def expected_by_sql(paths):
    with duckdb.connect() as connection:
        for name, columns in {
            "documents": "doc_id, text, source",
            "labels": "*",
        }.items():
            connection.sql(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{paths[name]}'"
            )
        return connection.sql(queries.FILTER_INTERACTIONS_SQL).to_arrow_table()


@pytest.mark.parametrize("names", [["only"], ["short", "loud", "spam", "copy"]])
def test_audit_matches_simulated_cascades_on_random_masks(scattered, names):
    rng = random.Random(0)
    rows = [
        (
            rng.choice("aab"),
            rng.getrandbits(len(names)),
            rng.choice([True, False, None]),
        )
        for _ in range(200)
    ]
    rows.append(("spotless", 0, True))
    failures_df = scattered.createDataFrame(
        rows, "part string, mask int, precious boolean"
    )
    audit_df = audit_filter_orders(failures_df, names, precious_lost=F.col("precious"))

    def decode_mask(mask):
        return {name for bit, name in enumerate(names) if mask >> bit & 1}

    expected = [
        (part, *row)
        for part in ("a", "b", "spotless")
        for row in run_cascades(
            [(decode_mask(x[1]), x[2]) for x in rows if x[0] == part], names
        )
    ]
    assert collect_sorted_rows(audit_df) == sort_rows(expected)


def test_copy_filter_flags_duplicates_of_a_smaller_id_across_parts(spark):
    rows = [
        (2, "x", "a"),
        *[(1, "x", None)] * 2,
        (None, "x"),
        (3, None),
        (4, ""),
        (5, "X"),
    ]
    failures_df = find_failures(
        documents(spark, rows), {"x": F.col("text") == "x"}, copy_filter=True
    )
    masks = [(2, "a", 3), (1, "", 1), (1, "", 1), (None, "web", 1)]
    assert collect_sorted_rows(failures_df) == sort_rows(
        [*masks, (3, "web", 0), (4, "web", 2), (5, "web", 0)]
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters"):
        audit_filter_orders(find_failures(documents(spark, []), {}), "ABCDEFGH")


def test_query_matches_reference_sql(spark, sample_dir):
    paths = {name: f"{sample_dir}/{name}.parquet" for name in ("documents", "labels")}
    assert_same_rows(
        queries.filter_interactions(spark, sample_dir), expected_by_sql(paths)
    )


def test_query_matches_reference_sql_on_edge_cases_and_thresholds(spark, tmp_path):
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join(words[:n]) for n in (49, 50)]
    texts += [" ".join(words[:n] + words[: 100 - n]) for n in (64, 65)]
    texts += ["A" * n + "😀" * (100 - n) for n in (5, 6)] + [prose(1) + "|"] * 2
    rows = [
        *make_edge_case_rows(),
        *((n, text, [None, "", "web"][n % 3]) for n, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumns(
        dict.fromkeys(["part", "mask", "n", "toxic"], F.lit("mine"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (2, None, 1),
        (7, 1, 1),
        (None, 1, 1),
        (900, 1, None),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    paths = {
        name: f"{tmp_path}/{name}.parquet/*.parquet" for name in ("documents", "labels")
    }
    assert_same_rows(
        queries.filter_interactions(spark, str(tmp_path)), expected_by_sql(paths)
    )
