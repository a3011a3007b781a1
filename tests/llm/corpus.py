"""Small synthetic corpora for the tests, generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi nu ra se ti vo wen dor él ñu ßa".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Synthetic edge cases: null, empty, whitespace-only, unusual whitespace and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "Two WORDS",
    "É É é\x1cx\x0by\x0cz",
    "😀\0😀 \n\n a\n",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node root fields repeats result size score ids kept removed shard epoch block start "
    "body label digest held_out n_words fingerprint words _0"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentence-like text with a line break roughly every 25 words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        is_function_word = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        words.append(word + (".\n" if rng.random() < 0.04 else " "))
    return "".join(words).rstrip(".\n ") + "."


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts (with their index as id) or ``(id, text[, source])`` tuples."""
    rows_with_id = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    rows_with_source = [(*row, "web")[:3] for row in rows_with_id]
    return spark.createDataFrame(
        rows_with_source, "doc_id bigint, text string, source string"
    )


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (910, prose(910, 30_000)),
        *[(911, prose(911))] * 2,
        (912, prose(912)),
        (912, prose(913)),
        (None, prose(914)),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
