"""Deduplicate text across a corpus by hashing lines or paragraphs.

Texts are split into *units*, which are normalized for case and whitespace, hashed, and grouped by
digest across the corpus. The occurrence in the document with the smallest id is kept. The others
are removed, and their offsets in the original text are reported.

Line digests miss a passage pasted into the middle of a line, so a sparse sample of word windows is
hashed as additional units. Sampling is content-defined (mod-minimizers), so both copies of a
passage select the same windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casewright.llm.arrays import (
    flatten_lists,
    is_run_start,
    expand_ranges,
    iter_text_chunks,
    get_utf8_buffers,
)
from casewright.llm.frames import (
    INPUT_ROW_COLUMN,
    IntermediateTables,
    wrap_input_rows,
    unwrap_input_rows,
    saved,
    sanitize_text,
)
from casewright.llm.words import (
    WordSpans,
    find_words,
    hash_runs,
    hash_windows,
    hash_words,
)

_UNIT_SCHEMA = "high long, low int, rank long, variant long, first int, count int, repeated boolean"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_LINE_FEEDS = {"line": 1, "paragraph": 2}
_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting duplicate text.

    ``unit`` is a line or a paragraph (delimited by blank lines). Adjacent duplicate units merge into
    a span, which is removed if it has at least ``min_words`` words. The default preserves headings
    and common phrases; 1 removes every duplicate line. A duplicate passage of ``passage_words``
    words is always detected, regardless of line breaks. If it is None, only whole units are matched.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 35
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.unit not in _LINE_FEEDS:
            raise ValueError(f"unknown unit: {self.unit}")
        if self.passage_words and (
            self.stride < 2 or self.window_words < self.min_words
        ):
            raise ValueError(
                "passage_words must be at least 8, and a third more than min_words"
            )

    @property
    def stride(self) -> int:
        """Maximum distance in words between consecutive sampled windows."""
        return self.passage_words // 4

    @property
    def window_words(self) -> int:
        """Window length in words, chosen so that every passage contains a sampled window."""
        return self.passage_words - self.stride + 1


def _find_line_spans(
    data: np.ndarray, words: WordSpans, min_newlines: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each non-blank line or paragraph."""
    next_word_indices = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    is_unit_start = (
        np.bincount(next_word_indices, minlength=len(words.starts) + 1) >= min_newlines
    )
    is_unit_start[words.bounds] = True
    bounds = np.flatnonzero(is_unit_start)
    return bounds[:-1], np.diff(bounds)


def _sample_windows(
    hashes: np.ndarray, words: WordSpans, config: RepeatConfig
) -> np.ndarray:
    """Return the start word index of one window per passage, based only on that passage's words."""
    ngram_size = 3 + (config.window_words - 3) % config.stride
    ngrams_per_passage = config.passage_words - ngram_size + 1
    minimizers = hash_windows(hashes, ngram_size) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < ngrams_per_passage:
        step = min(width, ngrams_per_passage - width)
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    passage_counts = np.maximum(np.diff(words.bounds) - config.passage_words + 1, 0)
    passage_starts = expand_ranges(words.bounds[:-1], passage_counts)
    minimizer_positions = minimizers.take(passage_starts).astype(np.uint32)
    window_starts = (
        passage_starts + (minimizer_positions - passage_starts) % config.stride
    )
    return window_starts[is_run_start(window_starts)]


def _hash_units(batch: pa.RecordBatch, config: RepeatConfig) -> pa.RecordBatch:
    """Compute a 96-bit digest per unit and flag duplicates within each text, without a shuffle."""
    data, bounds = get_utf8_buffers(pc.utf8_lower(batch["text"]))
    words = find_words(data, bounds)
    hashes = hash_words(data, words)
    starts, counts = _find_line_spans(data, words, _LINE_FEEDS[config.unit])
    if config.passage_words:
        window_starts = _sample_windows(hashes, words, config)
        starts = np.append(starts, window_starts)
        counts = np.append(counts, np.full(len(window_starts), config.window_words))
    high, low = (
        hash_runs(hashes, starts, counts, seed).view(np.int64) for seed in (0, 1)
    )
    order = np.lexsort([starts, high])
    high, low, starts, counts = (
        column[order] for column in (high, low, starts, counts)
    )
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_group_start = is_run_start(high) | is_run_start(text_indices)
    is_duplicate = starts > starts[is_group_start][np.cumsum(is_group_start) - 1]
    span_columns = [
        column.astype(np.int32)
        for column in (starts - words.bounds[text_indices], counts)
    ]
    key_columns = batch.select(["rank", "variant"]).take(text_indices).columns
    return pa.record_batch(
        [high, low.astype(np.int32), *key_columns, *span_columns, is_duplicate],
        ["high", "low", "rank", "variant", "first", "count", "repeated"],
    )


def _merge_spans(
    starts: list[int], counts: list[int], min_words: int
) -> list[list[int]]:
    """Merge overlapping or adjacent units into ``[start, end)`` spans of at least ``min_words``."""
    merged: list[list[int]] = []
    for start, count in sorted(zip(starts, counts)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + count)
        else:
            merged.append([start, start + count])
    return [span for span in merged if span[1] - span[0] >= min_words]


def _remove_spans(text: str, spans: list[list[int]]) -> dict:
    """Remove each span and the whitespace on one side, keeping the side with more newlines."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    words = find_words(code_points, np.array([0, len(text)]))
    starts = [*words.starts.tolist(), len(text)]
    ends = [0, *words.ends.tolist()]
    kept_parts, removed_spans, cursor = [], [], 0
    for start_word, end_word in spans:
        newline_counts = [
            text.count("\n", ends[word], starts[word])
            for word in (start_word, end_word)
        ]
        is_first = start_word == 0
        is_last = end_word == len(words.starts)
        strip_leading = is_last or (
            newline_counts[0] < newline_counts[1] and not is_first
        )
        start = ends[start_word] if strip_leading else starts[start_word]
        end = ends[end_word] if strip_leading and not is_first else starts[end_word]
        kept_parts.append(text[cursor:start])
        removed_spans.append({"start": start, "end": end})
        cursor = end
    return {"text": "".join([*kept_parts, text[cursor:]]), "removed": removed_spans}


def _find_duplicate_units(df: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return the ``units`` that duplicate an earlier occurrence, per ``rank`` and ``variant``.

    ``variant`` is a hash of the text that distinguishes rows with the same rank.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield _hash_units(batch[chunk], config)

    with IntermediateTables(df.sparkSession, "units") as tables:
        units_df = tables.save(
            df.select("rank", "variant", "text").mapInArrow(
                hash_partition, _UNIT_SCHEMA
            )
        )
        first_in_text_df = units_df.where("not repeated")
        # Materialize so both join sides are plain shuffles and a skewed digest can be split.
        shared_digests_df = tables.save(
            first_in_text_df.groupBy("high", "low")
            .agg(F.min("rank").alias("earliest"), F.max("rank").alias("latest"))
            .where("earliest < latest")
        )
        duplicates_df = first_in_text_df.join(shared_digests_df, ["high", "low"]).where(
            "rank > earliest"
        )
        return saved(
            duplicates_df.select(units_df.columns)
            .union(units_df.where("repeated"))
            .groupBy("rank", "variant")
            .agg(F.collect_set(F.struct("first", "count")).alias("units")),
            "repeats",
        )


def remove_repeats(
    docs: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate text from each row and record the deleted spans in ``removed``.

    ``removed`` lists ``start`` and exclusive ``end`` as 0-based code point offsets in the original
    text. If a passage starts or ends mid-line, fewer than ``config.stride`` words may remain at that
    end. ``id_column`` can be any integer rank. Within a text, the first occurrence is kept.

    Every row is returned, with an empty text if everything was removed. Texts without duplicates,
    including null and empty ones, are unchanged. Null ids rank last. Rows with equal rank, such as
    duplicate rows, are not deduplicated against each other. Empty input gives empty output.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_units(texts: pa.Array, unit_lists: pa.Array) -> pa.Array:
        units, bounds = flatten_lists(unit_lists)
        starts, counts = (
            units.field(name).to_numpy().tolist() for name in ("first", "count")
        )
        results = [None] * len(texts)
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            row_slice = slice(bounds[row], bounds[row + 1])
            if spans := _merge_spans(
                starts[row_slice], counts[row_slice], config.min_words
            ):
                results[row] = _remove_spans(texts[row].as_py(), spans)
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    rank = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_RANK))
    keyed_df = wrap_input_rows(
        docs, rank=rank, variant=F.xxhash64(sanitize_text(text_column))
    )
    text = sanitize_text(F.col(INPUT_ROW_COLUMN)[text_column])
    duplicates_df = _find_duplicate_units(keyed_df.withColumn("text", text), config)
    deduped_df = (
        keyed_df.join(duplicates_df, ["rank", "variant"], "left")
        .withColumn("cut", remove_units(F.when(F.isnotnull("units"), text), "units"))
        .select(INPUT_ROW_COLUMN, F.inline(F.array("cut")))
    )
    cleaned_text = F.coalesce("text", F.col(INPUT_ROW_COLUMN)[text_column])
    return unwrap_input_rows(
        deduped_df.select(
            F.col(INPUT_ROW_COLUMN)
            .withField(text_column, cleaned_text)
            .alias(INPUT_ROW_COLUMN),
            F.coalesce("removed", F.array()).alias("removed"),
        ),
        "removed",
    )
