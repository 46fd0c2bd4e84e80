"""Heuristic quality rules: thresholds on length, symbol, stop-word and line ratios.

The rules compile to a single projection of built-in functions. Each row is evaluated independently,
with no shuffle or Python UDF, in O(n log n) time for a text of n words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import any_of
from casewright.llm.frames import (
    INPUT_ROW_COLUMN,
    wrap_input_rows,
    unwrap_input_rows,
    sanitize_text,
)


class QualityRule(NamedTuple):
    """Inclusive bounds on ``measure``, or on the ratio ``measure / per`` if ``per`` is set."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# Reject documents that are too short or too repetitive for any use case.
BASE_RULES = (
    QualityRule("few_words", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", at_most=0.25),
    QualityRule("few_letters", "n_letters", "word_chars", at_least=0.6),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from have",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los del se las por un para con no una su al es",
}

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_exclamations",
    "n_letters",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_SPACE = r"\x20\x09-\x0D"
_PHRASE_WORDS = 3


def _slice_from(items: Column, offset: int, length: Column) -> Column:
    return F.slice(items, offset + 1, F.greatest(length, F.lit(0)))


def _sorted_phrases(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_ngrams = F.size(words) - (_PHRASE_WORDS - 1)
    shifted_words = [
        _slice_from(words, i, num_ngrams).alias(f"w{i}") for i in range(_PHRASE_WORDS)
    ]
    positions = _slice_from(F.sequence(F.lit(0), F.size(words)), 0, num_ngrams).alias(
        "position"
    )
    return F.sort_array(F.arrays_zip(*shifted_words, positions))


def _count_repeated_words(sorted_ngrams: Column) -> Column:
    """Count the word positions covered by duplicate n-grams, comparing neighbours in sort order."""

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        offsets = range(_PHRASE_WORDS)
        is_different = any_of(
            left[f"w{i}"] != right[f"w{i}"] for i in reversed(offsets)
        )
        positions = [ngram["position"] + i for ngram in (left, right) for i in offsets]
        return F.when(~is_different, F.array(*positions))

    duplicates = F.zip_with(
        sorted_ngrams,
        _slice_from(sorted_ngrams, 1, F.size(sorted_ngrams)),
        get_duplicate_positions,
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(duplicates))))


def _build_measures(stop_words: Sequence[str]) -> dict[str, Column]:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    joined_words = F.array_join(words, "")

    def count_ascii_chars(characters: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, f"[{characters}]", "")
        )

    def has_bullet(line: Column) -> Column:
        return F.left(F.ltrim(line, F.lit(" \t")), F.lit(2)).rlike(
            f"^[-*•‣◦][{_SPACE}]"
        )

    def has_ellipsis(line: Column) -> Column:
        return any_of(
            F.rtrim(line, F.lit(" \t\r")).endswith(suffix) for suffix in ("...", "…")
        )

    return {
        "n_words": F.size(words),
        "word_chars": F.length(joined_words),
        "n_symbols": count_ascii_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("phrases")),
        "n_exclamations": count_ascii_chars("!"),
        "n_letters": F.length(F.regexp_replace(joined_words, r"[^\p{L}\p{M}]+", "")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, has_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, has_ellipsis)),
    }


def _violates_rule(rule: QualityRule) -> Column:
    """Return true where the rule is violated. A zero denominator gives null, which passes."""
    if unknown_measures := {rule.measure, rule.per} - {*MEASURES, None}:
        raise ValueError(
            f"rule {rule.name} uses an unknown measure: {unknown_measures.pop()}"
        )
    value = F.try_divide(rule.measure, rule.per) if rule.per else F.col(rule.measure)
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``MEASURES`` columns, ``failed_rules`` (rule names) and ``kept`` (no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one, and ``n_repeat_words`` counts words in trigrams that occur more
    than once. Stop words match in lowercase or capitalized form.

    For a null or empty text all measures are 0, and ``few_words`` is the only default rule that
    fails. Bounds are inclusive. Texts are not truncated, and duplicate rows each get the same
    result. Empty input gives empty output.
    """
    all_stop_words = {word for words in stop_words.values() for word in words.split()}
    measures = _build_measures(
        sorted(all_stop_words | {word.capitalize() for word in all_stop_words})
    )
    failed_rules = F.array(*[F.when(_violates_rule(rule), rule.name) for rule in rules])
    words = F.array_remove(F.split("text", f"[{_SPACE}]"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    measures_struct = F.struct(
        *[measures[name].cast("long").alias(name) for name in MEASURES]
    )
    evaluated_df = (
        wrap_input_rows(docs, text=sanitize_text(text_column))
        .withColumns({"words": words, "lines": lines})
        .withColumn("phrases", _sorted_phrases(F.col("words")))
        # inline blocks predicate pushdown; otherwise a caller's filter would re-split the text per rule.
        .select(INPUT_ROW_COLUMN, F.inline(F.array(measures_struct)))
        .withColumn("failed_rules", F.array_compact(failed_rules.cast("array<string>")))
        .withColumn("kept", F.size("failed_rules") == 0)
    )
    return unwrap_input_rows(evaluated_df, *MEASURES, "failed_rules", "kept")
