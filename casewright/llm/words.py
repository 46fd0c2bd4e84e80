"""Vectorized tokenization and 64-bit hashing of words and word sequences.

Words are delimited by ASCII whitespace. Hashes depend only on the input bytes, so they are stable
across tasks and runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewright.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    distinct,
    mix64,
    expand_ranges,
    iter_text_chunks,
    get_utf8_buffers,
)


class WordSpans(NamedTuple):
    """Start and end character offsets of each word, and the word index bounds of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(characters: np.ndarray, text_bounds: np.ndarray) -> WordSpans:
    """Find the word spans in texts given as UTF-8 bytes or code points."""
    is_word_char = np.zeros(len(characters) + 2, bool)
    is_word_char[1:-1] = (characters != ord(" ")) & (
        (characters < ord("\t")) | (characters > ord("\r"))
    )
    is_boundary = is_word_char[1:] != is_word_char[:-1]
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & is_word_char[1:])
    ends = np.flatnonzero(is_boundary & is_word_char[:-1])
    return WordSpans(starts, ends, np.searchsorted(starts, text_bounds))


def _hash_rows(values: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive hash per row. Values must be well mixed and rows non-empty."""
    salts = (
        expand_ranges(1, counts).view(np.uint64) + np.uint64(seed << 40)
    ) * GOLDEN_RATIO_64
    return np.add.reduceat(mix64(values + salts), counts_to_bounds(counts)[:-1])


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Hash each word, reading its bytes in 8-byte blocks."""
    lengths = words.ends - words.starts
    block_counts = (lengths + 7) >> 3
    offsets = np.repeat(words.starts, block_counts) + (
        expand_ranges(0, block_counts) << 3
    )
    excess_bytes = np.maximum(
        offsets + 8 - np.repeat(words.ends, block_counts), 0
    ).view(np.uint64)
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    return _hash_rows(
        mix64(blocks[offsets] << (excess_bytes << 3)), block_counts
    ) + mix64(lengths.view(np.uint64))


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each run of ``counts[i]`` words from ``starts[i]``. Seeds give independent hashes."""
    return _hash_rows(hashes.take(expand_ranges(starts, counts)), counts, seed)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash a sliding window of ``width`` words at each position, truncated at the array's end."""
    windows = hashes.copy()
    for offset, multiplier in enumerate(
        mix64(np.arange(1, width, dtype=np.uint64) * GOLDEN_RATIO_64) | 1, 1
    ):
        windows[:-offset] += hashes[offset:] * multiplier
    return mix64(windows)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, ignoring ASCII case.

    A text with fewer than ``width`` words yields a single shingle, and one with no words yields none.
    """
    result = []
    for chunk in iter_text_chunks(texts):
        data, bounds = get_utf8_buffers(pc.ascii_lower(texts[chunk]))
        words = find_words(data, bounds)
        hashes = hash_words(data, words)
        starts, word_counts = words.bounds[:-1], np.diff(words.bounds)
        shingles = hash_windows(hashes, width)
        is_short = (word_counts > 0) & (word_counts < width)
        shingles[starts[is_short]] = hash_runs(
            hashes, starts[is_short], word_counts[is_short]
        )
        ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
        result += [distinct(shingles[start:end]) for start, end in zip(starts, ends)]
    return result
