"""Tests for quality rules: counts against a pure Python reference, and a failing text per rule."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierseries.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    evaluate_rules,
    filter_by_rules,
)


def reference_base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "é#",
        " ",
        " ",
        "\n",
        "\r\n",
        "|",
    ]
    rows = [
        (i, " ".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(200)
    ]
    rows += make_edge_case_rows()
    evaluated_df = evaluate_rules(with_conflicting_columns(documents(spark, rows)))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_sorted_rows(evaluated_df, *columns) == sort_rows(
        (i, *reference_base_counts(text or "")) for i, text in rows
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    """Among 300,000 distinct trigrams, about ten pairs collide on 32 bits of their hashes."""
    distinct_text = " ".join(f"w{i}" for i in range(300_000))
    docs = documents(
        spark, [distinct_text, f"{distinct_text} w7 w8 w9", "spam " * 100_000]
    )
    assert collect_sorted_rows(evaluate_rules(docs), "doc_id", "n_repeat_words") == [
        (0, 0),
        (1, 6),
        (2, 100_000),
    ]


def test_each_rule_rejects_its_violating_text(spark):
    words = prose(1, 200).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 200, 10)]
    # Variants of one synthetic text, each corrupted to fail exactly one rule.
    invalid_texts = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "odd_word_length": " ".join(
            word * 5 if len(word) > 4 else word for word in words
        ),
        "symbols": " ".join(word + "##" if len(word) > 4 else word for word in words),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 4),
        "repeated_lines": "\n".join(
            [" ".join(words), *"abcdefgh", *"acegbdfh", *"hgfedcba"]
        ),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}… " for line in lines),
    }
    assert list(invalid_texts) == [rule.name for rule in DEFAULT_RULES]
    valid_texts = [" ".join(words[:50]), "\n".join(lines)]
    docs = with_conflicting_columns(
        documents(spark, [*invalid_texts.values(), *valid_texts])
    )
    actual = [
        (row.failed_rules, row.kept)
        for row in evaluate_rules(docs).orderBy("doc_id").collect()
    ]
    assert actual == [([name], False) for name in invalid_texts] + [([], True)] * 2
    assert collect_sorted_rows(filter_by_rules(docs), "text", "kept") == sort_rows(
        (x, "mine") for x in valid_texts
    )


def test_ratio_threshold_is_inclusive(spark):
    docs = documents(spark, ["a b c a b c d e f g h i", "a b c a b c d e f g h", None])
    rules = [Rule("repeats", "n_repeat_words", per="n_words", most=50)]
    assert collect_sorted_rows(filter_by_rules(docs, rules), "doc_id") == [(0,), (2,)]


def test_plan_is_single_pass_without_shuffles_or_python_udfs(spark, sample_dir):
    valid_df = evaluate_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).filter("kept")
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python", plan) and plan.count("array_distinct") == 1
