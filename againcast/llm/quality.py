"""Quality rules: a table of thresholds compiled into a single projection of built-in functions.

There are no explodes, shuffles or Python UDFs, so the filter runs at scan speed and is not affected
by key skew.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from againcast.llm.corpus import WORD_PATTERN, texts, sanitized_text
from againcast.llm.expressions import let, named_struct
from againcast.validation import require_known


class QualityRule(NamedTuple):
    """Inclusive bounds that a measure must fall within for a document to pass."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("non_letter_ratio", most=0.25),
    QualityRule("capital_ratio", most=0.3),
    QualityRule("stop_word_ratio", least=0.03),
    QualityRule("words_per_line", least=3),
    QualityRule("duplicate_line_ratio", most=0.5),
    QualityRule("repeated_word_ratio", most=0.5),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by at this are from or an have not but
    der die das und in ist den von zu mit sich des auf für nicht ein eine dem im als auch es
    de la le et les des en un une du que est pour qui dans au pas sur par ne il ce
    de la que el en y a los del se las por un para con no una su al es lo como
""".split()

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / F.greatest(counts[denominator], F.lit(1))


QUALITY_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "non_letter_ratio": _ratio("n_non_letters", "word_chars"),
    "capital_ratio": _ratio("n_capitals", "word_chars"),
    "stop_word_ratio": _ratio("n_stop_words", "n_words"),
    "words_per_line": _ratio("n_words", "n_lines"),
    "duplicate_line_ratio": _ratio("n_dup_lines", "n_lines"),
    "repeated_word_ratio": _ratio("n_repeat_words", "n_words"),
}


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``failed_rules`` (measure names) and ``kept`` for each input row.

    Null or empty text has counts and ratios of 0. Bounds are inclusive. Rows are evaluated
    independently, so duplicate rows and null ids are preserved.
    """
    verdict = compile_rules(F.col("text"), rules, stop_words).alias("verdict")
    columns = [
        "verdict.counts.*",
        "verdict.failed_rules",
        "size(verdict.failed_rules) = 0 AS kept",
    ]
    return texts(docs).select("doc_id", verdict).selectExpr("doc_id", *columns)


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.where(
        F.size(compile_rules(sanitized_text(), rules, stop_words)["failed_rules"]) == 0
    )


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Compile the rules into a single struct expression with ``counts`` and ``failed_rules``."""
    require_known([rule.measure for rule in rules], QUALITY_MEASURES, "measure")

    def evaluate_rules(counts: Column) -> Column:
        failures = F.array(
            *[F.when(_violates_rule(rule, counts), rule.measure) for rule in rules]
        )
        return named_struct(
            {
                "counts": counts,
                "failed_rules": F.array_compact(failures.cast("array<string>")),
            }
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        words,
        lambda words: let(
            lines, lambda lines: _compute_text_counts(text, words, lines, stop_words)
        ),
    )
    return let(counts, evaluate_rules)


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    lower_bound = float("-inf") if rule.least is None else rule.least
    upper_bound = float("inf") if rule.most is None else rule.most
    return ~QUALITY_MEASURES[rule.measure](counts).between(lower_bound, upper_bound)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return named_struct({name: count.cast("long") for name, count in counts.items()})


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams that repeat in the text. Sorting makes duplicates adjacent."""
    word_fields = [f"word_{offset}" for offset in range(REPEAT_WINDOW)]

    def build_ngram(_: Column, i: Column) -> Column:
        return named_struct(
            {name: words[i + offset] for offset, name in enumerate(word_fields)}
            | {"at": i}
        )

    def is_equal(left: Column, right: Column) -> Column:
        all_equal = F.lit(True)
        for name in reversed(word_fields):
            all_equal &= left[name] == right[name]
        return all_equal

    def find_duplicate_starts(ngrams: Column) -> Column:
        duplicates = F.filter(
            ngrams,
            lambda x, i: is_equal(x, F.get(ngrams, i - 1))
            | is_equal(x, F.get(ngrams, i + 1)),
        )
        return F.sort_array(duplicates["at"])

    def count_covered_words(starts: Column) -> Column:
        covered_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(covered_counts, F.lit(0), lambda acc, count: acc + count)

    ngrams = F.transform(F.slice(words, REPEAT_WINDOW, F.size(words)), build_ngram)
    return let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
