"""Entry points that run each corpus operator with its production settings.

Each query takes ``(spark, data_dir)``. The directory contains the Parquet tables ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url).
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.llm.bpe import load_tokenizer, round_trip
from tierseries.llm.columns import materialize_in_batches
from tierseries.llm.embedding_dedup import find_near_duplicate_vectors
from tierseries.llm.filter_audit import audit_filter_orders, find_failures
from tierseries.llm.lm_scoring import score_texts
from tierseries.llm.mixing import MixSettings, SourceMix
from tierseries.llm.packing import read_packed, write_packed
from tierseries.llm.quality_classifier import fit_quality, score_quality
from tierseries.llm.quality_rules import BASE_RULES, evaluate_rules
from tierseries.llm.simhash import find_near_duplicate_groups
from tierseries.llm.splits import repartition_for_parallelism
from tierseries.llm.suffix_dedup import find_repeats
from tierseries.llm.token_alignment import (
    TEXT_BATCH_BYTES,
    count_links,
    add_token_links,
    score_links,
    align_token_groups,
)
from tierseries.llm.token_spans import TokenizerPair
from tierseries.llm.toxicity import fit_toxicity, score_toxicity
from tierseries.llm.url_filters import ALLOW, BLOCK, classify_urls, create_rule_table
from tierseries.llm.words import text_or_empty, split_words
from tierseries.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its group at Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return compute_token_digests(read_table(spark, data_dir)).drop("ids")


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``, returning each row's token ids and SHA-256 digests."""
    return round_trip(docs.select("doc_id", "text"), load_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the line CRF, holding out 20% of the labels."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality(docs, _read_training_labels(spark, data_dir))
    )
    return scored.select(*_prediction_columns(threshold=0.3), "n_lines", "bad_lines")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at a cosine threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rule results per document. ``base_failed`` flags short or repetitive text."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return evaluate_rules(read_table(spark, data_dir).select("doc_id", "text")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *[base_failed.alias("base_failed"), "kept", "failed_rules"],
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models.

    One of seven folds is held out.
    """
    return score_texts(
        read_table(spark, data_dir), load_tokenizer(), held_out=_fold_id(7) == 2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of the labels."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_toxicity(docs, _read_training_labels(spark, data_dir))
    )
    return scored.select(*_prediction_columns(threshold=0.5))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix of 150% of the corpus."""
    return SourceMix(read_table(spark, data_dir), SOURCE_WEIGHTS, MIX_SETTINGS).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a digest of the remaining bytes."""
    repeats = find_repeats(
        read_table(spark, data_dir).select("doc_id", "text"), min_bytes=200
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return repeats.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as matrices of 2,048-token sequences, and read every sequence back."""
    output_dir = new_scratch_path(spark, "packed")
    write_packed(
        read_table(spark, data_dir), load_tokenizer(), output_dir, sequence_length=2048
    )
    return read_packed(spark, output_dir)


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score links by frequency."""
    docs = repartition_for_parallelism(read_table(spark, data_dir)).select(
        "doc_id", "text"
    )
    aligned = add_token_links(docs, align_token_groups("text", TokenizerPair())).drop(
        "text"
    )
    aligned = materialize_in_batches(aligned, "links", TEXT_BATCH_BYTES)
    return score_links(aligned, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or ``pattern`` that determined it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site, rule = F.col("is_site"), F.col("rule")
    return classify_urls(pages, create_rule_table(spark, SITE_RULES)).select(
        *["page_id", "host", "path", F.when(is_site, rule).alias("rule"), "verdict"],
        F.when(~is_site, rule).alias("pattern"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all and labelled documents removed per source, for every ordering of five filters.

    The filters reject texts that are short (A), repetitive (B), uppercase-heavy (C), contain markup
    (D) or are exact duplicates (E).
    """
    text = text_or_empty("text")
    words = split_words("text")
    n_words, n_distinct = (
        F.size(x).cast("bigint") for x in (words, F.array_distinct(words))
    )
    uppercase = F.regexp_replace(text, "[^A-Z]++", "")
    n_uppercase, n_characters = (F.length(x).cast("bigint") for x in (uppercase, text))
    filters = {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * n_uppercase > 5 * n_characters,
        "D": text.rlike("[#$%&*|]"),
    }
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    flags = labels.agg(
        *[F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")]
    )
    failures = find_failures(
        repartition_for_parallelism(read_table(spark, data_dir)),
        filters,
        copy_filter=True,
    )
    labelled = failures.join(flags, "doc_id", "left")
    metrics = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filter_orders(labelled, [*filters, "E"], separator="", **metrics).drop(
        "filter"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)


def _prediction_columns(threshold: float) -> list[Column]:
    """Return the output columns. Rows with a null id have no label, so they count as held out."""
    held_out = (F.zeroifnull(_fold_id(5)) == 0).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out, F.col("score"), predicted]


# DuckDB reference queries for results expressible in SQL. Tests compare the Spark output to these.

_WORDS_SQL = r"""
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

BASE_RULE_COUNTS_SQL = rf"""
    WITH docs AS ({_WORDS_SQL}),
    phrases AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
        FROM docs
    ),
    repeated AS (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) AS t(step) GROUP BY 1
    ),
    lined AS (
        SELECT *, [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
        FROM docs
    )
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
            translate(unnest(words || ['']), '{ascii_uppercase}', '{ascii_lowercase}') AS token
        FROM ({_WORDS_SQL})
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""

SITE_RULES_SQL = f"""
    WITH rules(rule_host, rule_path, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
            ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ),
    addresses AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                '{ascii_uppercase}', '{ascii_lowercase}'
            ) AS host
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM addresses
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

FILTER_INTERACTIONS_SQL = f"""
    WITH RECURSIVE orders(letters) AS (
        SELECT ''
        UNION ALL
        SELECT letters || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
        WHERE NOT contains(letters, letter)
    ),
    docs AS (SELECT *, coalesce(text, '') AS body FROM ({_WORDS_SQL})),
    judged AS (
        SELECT coalesce(source, '') AS part,
            doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
            doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
            concat(
                if(len(words) < 50, 'A', ''),
                if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
            ) AS failed
        FROM docs
    ),
    trials AS (
        SELECT *, letters[step] AS letter, contains(failed, letter) AS fails,
            translate(failed, left(letters, step - 1), '') <> failed AS gone
        FROM judged, orders, range(1, 6) AS t(step) WHERE length(letters) = 5
    )
    SELECT part, letters AS filter_order, step::INT AS step,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
        (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
    FROM trials GROUP BY part, letters, step, letter
"""
