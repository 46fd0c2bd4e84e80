"""Pre-tokenize texts into words for byte-level BPE, which only merges within a word.

Word boundaries match the standard GPT-2 regex,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but are computed from the classes of adjacent characters, vectorized over a batch of texts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from casewright.llm.arrays import to_binary_array, get_utf8_buffers

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Split texts at the regex's word boundaries, keeping each of ``literals`` as a single word."""

    def __init__(self, literals: Collection[str] = ()):
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        longest_first = sorted(literals, key=len, reverse=True)
        self._literals = (
            re.compile("|".join(map(re.escape, longest_first))) if literals else None
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words in order as a binary array, and the word count of each text."""
        data, bounds = get_utf8_buffers(texts)
        joined_text = str(data.data, "utf-8")
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_starts = np.searchsorted(byte_offsets, bounds)
        literal_spans = self._find_literals(joined_text, text_starts)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[text_starts] = True
        is_hard_boundary[np.array(literal_spans, np.int64).ravel()] = True
        is_word_start = self._cuts(code_points, is_hard_boundary)
        for start, end in literal_spans:
            is_word_start[start + 1 : end] = False
        word_starts = np.flatnonzero(is_word_start)
        word_counts = np.diff(np.searchsorted(word_starts, text_starts))
        return to_binary_array(data, byte_offsets[word_starts]), word_counts

    def _find_literals(
        self, joined_text: str, text_starts: np.ndarray
    ) -> list[tuple[int, int]]:
        if not (self._literals and self._literals.search(joined_text)):
            return []
        return [
            match.span()
            for start, end in pairwise(text_starts)
            for match in self._literals.finditer(joined_text, start, end)
        ]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` on a cache miss as Unicode versions differ."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            matches = (
                kind
                for kind, char in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(char + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points)

    def _cuts(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. Matches and lookaheads never cross a hard boundary."""
        classes = self._classify(code_points)
        is_space = classes == _SPACE
        is_word_start = np.zeros_like(is_hard_boundary)
        is_word_start[1:-1] = classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word. A plain space attaches to that word.
        precedes_word = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
        is_word_start[:-2] |= precedes_word
        is_word_start |= is_hard_boundary
        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS if len(apostrophes) else ():
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        return is_word_start
