"""Byte-level BPE encoding and decoding, by an index of pair occurrences.

A task takes its partition in blocks of bounded size. It lays the block's distinct words end to end
as one linked list of symbols, and maps each mergeable pair to all its positions. Then it applies
the ranks that occur, in ascending order: one step merges a pair everywhere in the block, and files
the new pairs to the left and right under their own ranks. The work so follows the number of merges
made, and a word is merged once however often it occurs. Nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    to_binary_array,
    counts_to_bounds,
    chunks,
    distinct,
    flatten_lists,
    is_run_start,
    expand_ranges,
    iter_text_chunks,
    get_utf8_buffers,
)
from casewright.llm.frames import (
    INPUT_ROW_COLUMN,
    wrap_input_rows,
    unwrap_input_rows,
    sanitize_text,
)
from casewright.llm.pretokenize import WordSplitter

STANDARD_TOKENIZER = "byte_bpe_50k.json"

# The bytes that stand for themselves in a tokenizer file; the others count on from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_BLOCK_BYTES = 24 << 20
_SYMBOLS_AT_ONCE = 3 << 20
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. ``merges[rank]`` holds the left, right and merged token id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Read a file of the tokenizers library; by default the standard one in TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], STANDARD_TOKENIZER))
        stored = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(stored):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        shifted = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_of = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        byte_of |= {chr(0x100 + place): byte for place, byte in enumerate(shifted)}
        ids = stored["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in stored["added_tokens"]
        }
        spelled = {
            number: (
                token.encode()
                if token in special_ids
                else bytes(map(byte_of.get, token))
            )
            for token, number in (ids | special_ids).items()
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            pa.array(
                [spelled.get(number, b"") for number in range(max(spelled) + 1)],
                pa.binary(),
            ),
            np.array(
                [ids[sign] for sign in sorted(byte_of, key=byte_of.get)], np.int32
            ),
            np.array(merges, np.int32).reshape(-1, 3),
            special_ids,
        )


def _is_plain_byte_level(stored: dict) -> bool:
    """Whether the file asks for nothing that would change ids and that is not done here."""
    model = stored["model"]
    splitter = stored["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (stored["normalizer"] or splitter["add_prefix_space"])
        and not any(model.get(option) for option in options)
        and not any(
            token[option]
            for token in stored["added_tokens"]
            for option in token_options
        )
    )


class _RankTable:
    """The rank of any pair of token ids, in a hash table with linear probing."""

    def __init__(self, merges: np.ndarray):
        self._bits = (8 * len(merges) + 1).bit_length()
        self._keys = np.append(self._key(merges[:, 0], merges[:, 1]), _NONE)
        self._ranks = np.full(2**self._bits + len(merges), _NONE, np.int32)
        homeless = np.arange(len(merges))
        slots = self._slot(self._keys[:-1])
        while len(homeless):
            free = self._ranks[slots] == _NONE
            self._ranks[slots[free]] = homeless[free]
            displaced = self._ranks[slots] != homeless
            homeless = homeless[displaced]
            slots = slots[displaced] + 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - self._bits)).view(
            np.int64
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``_NONE``."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        ranks = self._ranks[slots]
        missed = np.flatnonzero((ranks != _NONE) & (self._keys[ranks] != keys))
        while len(missed):
            slots[missed] += 1
            ranks[missed] = found = self._ranks[slots[missed]]
            missed = missed[(found != _NONE) & (self._keys[found] != keys[missed])]
        return ranks


class _PairIndex:
    """Words as linked lists of symbols, and the positions of every pair that has a rank.

    A position is that of the pair's left symbol. Entries are not removed when a merge nearby
    destroys their pair; they are checked when their rank comes up.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, table: _RankTable):
        # Both ends of a word link to a last, spare position, whose symbol is in no pair.
        self.symbols = np.append(symbols, np.int32(_NONE))
        self._after = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[bounds - 1] = self._before[bounds] = len(symbols)
        self._table = table
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), 4 * CHUNK_BYTES):
            self._file(np.arange(start, min(start + 4 * CHUNK_BYTES, len(symbols))))

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._table.find(
            self.symbols[positions], self.symbols[self._after[positions]]
        )
        entries = ((ranks.astype(np.int64) << 32) | positions)[ranks != _NONE]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        firsts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, first, end in zip(
            ranks[firsts].tolist(), firsts, [*firsts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[first:end])

    def merge_all(self, merges: np.ndarray) -> None:
        """Apply the active ranks, lowest first. A symbol that is merged away becomes ``_NONE``."""
        symbols = self.symbols
        after = self._after
        before = self._before
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = merges[rank].tolist()
            at = np.concatenate(self._positions.pop(rank), dtype=np.int64)
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if not len(at):
                continue
            if left == right:
                at = self._without_overlaps(distinct(at))
            absorbed = after[at]
            symbols[at], symbols[absorbed] = merged, _NONE
            after[at] = following = after[absorbed]
            before[following] = at
            self._file(np.concatenate([before[at], at]))

    def _without_overlaps(self, at: np.ndarray) -> np.ndarray:
        """In a run of one symbol, every second pair merges, starting from the left."""
        places = np.arange(len(at))
        opens = np.append(True, self._after[at[:-1]] != at[1:])
        return at[(places - np.maximum.accumulate(places * opens)) % 2 == 0]


class Encoder:
    """Encodes Arrow texts within a task. Build it once per partition."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool = True):
        self._vocabulary = vocabulary
        self._special_ids = vocabulary.special_ids if match_special else {}
        self._splitter = WordSplitter(self._special_ids)
        self._table = _RankTable(vocabulary.merges)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a few texts at a time with their bounds, in the order of the texts."""
        for rows in iter_text_chunks(texts, _BLOCK_BYTES):
            block = texts[rows]
            words, counts = zip(
                *(self._splitter.split(block[few]) for few in iter_text_chunks(block))
            )
            # All chunks share one dictionary; those without words are left out.
            coded = pa.chunked_array(words).dictionary_encode().chunks
            ids, bounds = self._encode_words(coded[0].dictionary if coded else words[0])
            lengths = np.diff(bounds)
            numbers = (chunk.indices.to_numpy() for chunk in coded if len(chunk))
            for word_counts in counts:
                chosen = next(numbers) if word_counts.any() else np.empty(0, np.int32)
                sizes = lengths.take(chosen)
                yield (
                    ids.take(expand_ranges(bounds.take(chosen), sizes)),
                    counts_to_bounds(sizes)[counts_to_bounds(word_counts)],
                )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for rows in iter_text_chunks(words, _SYMBOLS_AT_ONCE):
            data, bounds = get_utf8_buffers(words[rows])
            symbols = self._vocabulary.byte_ids[data]
            for token, number in self._special_ids.items():
                if (word := pc.index(words[rows], token.encode()).as_py()) >= 0:
                    symbols[bounds[word] : bounds[word + 1]] = _NONE
                    symbols[bounds[word]] = number
            index = _PairIndex(symbols, bounds, self._table)
            index.merge_all(self._vocabulary.merges)
            left_over = np.flatnonzero(index.symbols != _NONE)
            ids.append(index.symbols[left_over])
            lengths.append(np.diff(np.searchsorted(left_over, bounds)))
        return np.concatenate(ids), counts_to_bounds(np.concatenate(lengths))


def _encode_batches(
    encoder: Encoder, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in batches:
        for ids, bounds in encoder.encode(texts):
            yield pa.ListArray.from_arrays(bounds.astype(np.int32), ids)


def _decode_lists(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    values, bounds = flatten_lists(lists)
    ids = values.fill_null(_NONE).to_numpy()
    known = (ids >= 0) & (ids < len(tokens))
    data, token_bounds = get_utf8_buffers(tokens.take(ids[known]))
    joined = to_binary_array(data, token_bounds[counts_to_bounds(known)[bounds]])
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
    match_special: bool = True,
) -> DataFrame:
    """Add each whole text's token ids, the same as the tokenizers library gives. None are added.

    The spelling of a special token becomes its id; without ``match_special`` it is ordinary text.
    A null or empty text has no ids. Rows are independent, so repeated rows get equal ids and an
    empty table stays empty.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(Encoder(vocabulary, match_special), batches)

    return docs.withColumn(
        ids_column, token_ids.asNondeterministic()(sanitize_text(text_column))
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the text that the ids spell, special tokens included.

    Null and unknown ids are skipped, a null list gives an empty text, and bytes that form no
    character become U+FFFD.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for few in chunks(np.diff(flatten_lists(lists)[1]) + 1, CHUNK_BYTES):
                yield _decode_lists(lists[few], tokens)

    return rows.withColumn(text_column, spelled(ids_column))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add the ``ids`` of :func:`encode` and, as ``decoded``, what :func:`decode` makes of them.

    Both run in one Python worker, where one after the other they would need two on every core.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _encode_batches(Encoder(vocabulary), batches):
            texts = _decode_lists(lists, vocabulary.tokens)
            yield pa.StructArray.from_arrays([lists, texts], ["ids", "decoded"])

    both = wrap_input_rows(
        docs, both=there_and_back.asNondeterministic()(sanitize_text(text_column))
    )
    return unwrap_input_rows(both.select(INPUT_ROW_COLUMN, "both.*"), "ids", "decoded")
