"""Rule-based quality filtering: a table of thresholds compiled into a single projection.

All rules use built-in row-level expressions, so there are no Python UDFs and no shuffle. The cost
per document is O(n log n) in the text length.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, with_pushdown_barrier, struct_of
from tierseries.llm.columns import with_struct_fields
from tierseries.llm.words import STOP_WORDS, WORD_REGEX, text_or_empty, split_words


class Rule(NamedTuple):
    """Inclusive bounds on a count or, if ``per`` is set, on its percentage of that other count.

    Ratios are compared by cross-multiplying, so they are exact and never divide by zero.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=50),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "word_chars", per="n_words", least=250, most=1200),
    Rule("symbols", "n_symbols", per="n_words", most=20),
    Rule("few_letters", "n_lettered_words", per="n_words", least=70),
    Rule("shouting", "n_capital_runs", per="n_words", most=50),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=60),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=50),
)

_SYMBOL = "[#*$%&|<>]"
_BULLET = r"\A\s*[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")
_PHRASE_WORDS = 3


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the :func:`text_counts` columns, the ``failed_rules`` names and the ``kept`` flag.

    All counts are zero for a null or empty text, so it can only fail rules on absolute counts.
    """
    return with_struct_fields(
        docs, with_pushdown_barrier(_build_rule_results(text, rules, stop_words))
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, without adding columns."""
    return docs.filter(_build_rule_results(text, rules, stop_words)["kept"])


def text_counts(text: ColumnOrName, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all the counts that rules can reference.

    Lines without words are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    text = text_or_empty(text)

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_stop_words": _count_matching(
                words, lambda word: F.lower(word).isin(*stop_words)
            ),
            "n_lettered_words": _count_matching(
                words, lambda word: word.rlike(r"\p{L}")
            ),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matching(lines, lambda line: line.rlike(_BULLET)),
            "n_ellipsis_lines": _count_matching(lines, _ends_with_ellipsis),
        }
        return struct_of(
            **{name: count.cast("bigint") for name, count in fields.items()}
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
    return _let(
        split_words(text),
        lambda words: _let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _build_rule_results(
    text: ColumnOrName, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        names = [F.when(~_passes_rule(rule, counts), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return _let(text_counts(text, stop_words), apply_rules)


def _passes_rule(rule: Rule, counts: Column) -> Column:
    numerator, denominator = counts[rule.count], 1
    if rule.per is not None:
        numerator = numerator * 100
        denominator = counts[rule.per]
    meets_min = (
        F.lit(True) if rule.least is None else numerator >= denominator * rule.least
    )
    return (
        meets_min
        if rule.most is None
        else meets_min & (numerator <= denominator * rule.most)
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting.

    Integers sort much faster than strings, so each n-gram's hash and position are first packed into
    one integer. Only n-grams with a duplicate hash are then compared by their text.
    """
    n_ngrams = F.size(words) - (_PHRASE_WORDS - 1)
    ngrams = F.arrays_zip(
        *[F.slice(words, 1 + i, n_ngrams) for i in range(_PHRASE_WORDS)]
    )
    sort_keys = F.transform(
        ngrams, lambda x, position: F.shiftleft(F.xxhash64(x), 32) + position
    )

    def unpack_key(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        ngram_text = F.concat_ws(" ", F.slice(words, position + 1, _PHRASE_WORDS))
        return struct_of(hash=F.shiftright(key, 32), phrase=ngram_text, place=position)

    def add_coverage(acc: Column, position: Column) -> Column:
        end = position + _PHRASE_WORDS
        return struct_of(
            total=acc["total"] + end - F.greatest(position, acc["end"]), end=end
        )

    candidates = F.transform(
        _filter_duplicated(sort_keys, lambda key: F.shiftright(key, 32)), unpack_key
    )
    positions = F.sort_array(
        _filter_duplicated(candidates, lambda ngram: ngram["phrase"])["place"]
    )
    n_covered = F.aggregate(positions, struct_of(total=0, end=0), add_coverage)["total"]
    return F.when(n_ngrams > 1, n_covered).otherwise(0)


def _filter_duplicated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the items and return those with the same key as an adjacent item."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = [
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            ]
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), filter_sorted)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return F.exists(F.lit(list(_ELLIPSES)), lambda ellipsis: trimmed.endswith(ellipsis))


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
