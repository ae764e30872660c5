"""Quality rules: a threshold table compiled into one Spark projection.

Each rule bounds one ratio of a document's text. All ratios are column
expressions, so a rule set is evaluated in a single narrow stage without user
functions and without a shuffle, whatever the sizes of sources or documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Up to this many distinct repeated windows are looked up one by one; more are found by sorting.
LOOKUP_WINDOWS = 64

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "with",
    "der", "die", "und", "das", "den", "ist", "von", "zu", "mit", "sich",
    "le", "la", "les", "des", "et", "un", "une", "que", "est", "pas",
    "el", "los", "las", "del", "y", "por", "una", "en", "no", "de",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``low <= measure <= high``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


DEFAULT_RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2.0, 12.0),
    Rule("symbol_share", "n_symbols / n_words", high=0.1),
    Rule("exclamation_share", "n_exclamations / n_words", high=0.3),
    Rule("stop_word_share", "n_stop_words / n_words", low=0.02),
    Rule("repeated_line_share", "n_dup_lines / n_lines", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay
    for sorting their windows.
    """

    def covered(starts: Column) -> Column:
        # Ascending window starts cover three words each, less what the next one covers.
        gaps = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def starts_by_lookup(hashes: Column, repeated: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.array_compact(at)

    def starts_by_sort(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        again = _let(
            F.sort_array(pairs),
            lambda found: F.filter(
                found,
                lambda w, j: (w["h"] == F.get(found, j - 1)["h"]) | (w["h"] == F.get(found, j + 1)["h"]),
            ),
        )
        return F.sort_array(F.transform(again, lambda w: w["i"]))

    def count(hashes: Column) -> Column:
        def with_repeats(ordered: Column) -> Column:
            repeated = F.array_distinct(F.filter(ordered, lambda h, i: h == F.get(ordered, i - 1)))
            return _let(
                repeated,
                lambda found: _let(
                    F.when(F.size(found) <= LOOKUP_WINDOWS, starts_by_lookup(hashes, found)).otherwise(
                        starts_by_sort(hashes)
                    ),
                    covered,
                ),
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(hashes), with_repeats)
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
        )

    return _let(words, lambda w: _let(windows(w), count))


def measure(docs: DataFrame) -> DataFrame:
    """Text measures per document: ``doc_id`` and the counts that rules refer to.

    Words are runs of characters other than space and ``\\x09-\\x0D``. A null
    text counts as empty, with all measures 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
    )
    stop_words = [form for w in STOP_WORDS for form in dict.fromkeys((w, w.capitalize(), w.upper()))]
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: w.isin(*stop_words))).cast("long").alias("n_stop_words"),
    )


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Judge every document by ``rules``.

    Returns one row per input row: ``doc_id``, the measures, ``base_failed``
    (under 50 words, or over half of the words in repeated three-word windows),
    ``failed_rules`` (names of the rules it breaks) and ``kept``. Null and empty
    texts fail the base rule. A rule whose ratio is undefined doesn't apply.
    Repeated rows and null ids are judged like any other.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")
    )
    broken = [
        F.when(~F.expr(f"try_divide({r.measure.replace(' / ', ', ')})").between(r.low, r.high), F.lit(r.name))
        for r in rules
    ]
    judged = measure(docs).withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>"),
        }
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(row.alias("doc_id"), "text")
    return apply_rules(packed, rules).filter("kept").select("doc_id.*")
