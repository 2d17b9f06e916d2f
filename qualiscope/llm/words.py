"""Vectorised word hashing over Arrow text columns.

The text operators read every word of every document.  Creating a Python
string per word is what such a pass costs most, so words are found and hashed
directly in the column's UTF-8 buffer: one table maps each byte to its folded
form or to "separator", and a word's hash is a polynomial over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; only bounds the scratch arrays, never the text.
PIECE_BYTES = 1 << 15

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_table(is_separator, lower: bool = True) -> np.ndarray:
    """Map every byte to itself, A-Z lowered if wished, or to 0 where it separates words.

    Bytes from 0x80 on belong to multi-byte characters and are kept, so a
    table speaks about ASCII characters only.  A NUL character that is part of
    words becomes 0xFF, which no UTF-8 text holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    for byte in range(128):
        if is_separator(chr(byte)):
            table[byte] = 0
    return table


def is_blank(character: str) -> bool:
    return character in " \t\n\r\x0b\x0c"


# Words split at white space only, the same with their case, and words of letters and digits.
BLANK_SEPARATED = byte_table(is_blank)
BLANK_SEPARATED_EXACT = byte_table(is_blank, lower=False)
ALPHANUMERIC = byte_table(lambda c: not c.isalnum())
LETTERS = byte_table(lambda c: not c.isalpha())


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, PIECE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= PIECE_BYTES + 1:
            _powers[base] = known
    return known


def member(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in a sorted array, and where."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start in them (one more at the end).

    Null rows are empty.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or rows[-1] == rows[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def fold(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The bytes as ``table`` maps them: folded, and 0 between words."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=np.uint8)


def find_words(folded: np.ndarray, rows: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start byte of every word, and each row's first word (one more at the end).

    With ``kinds``, a table from bytes to kinds, words are also cut between
    bytes of two different kinds other than 0.
    """
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if kinds is not None:
        kind = kinds[folded]
        begins[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    # A row's first character starts a word even if the row before ends with one.
    borders = rows[:-1][rows[:-1] < len(folded)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, rows)


def hash_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of a text column, and each row's first word (one more at the end).

    Equal words have equal hashes in every process; the words of row ``i`` are
    ``hashes[first[i]:first[i + 1]]``.  Null and empty texts have no words.
    """
    data, rows = text_buffer(column)
    folded = fold(data, table)
    starts, first = find_words(folded, rows)
    return hash_spans(folded, starts), first


def hash_spans(folded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``, which lists all words of the buffer in order."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        # As many whole words as fit a piece; one longer word makes a piece of its own.
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        end = int(starts[to]) if to < len(starts) else len(folded)
        piece = folded[starts[at] : end].astype(np.uint64)
        piece *= _power_table(_MULTIPLIER, len(piece))[: len(piece)]
        # Separators add nothing, so a word's sum is the difference of two running sums.
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece, out=sums[1:])
        local = starts[at:to] - starts[at]
        hashes[at:to] = mix(np.diff(sums[np.append(local, len(piece))]) * _power_table(_INVERSE, len(piece))[local])
        at = to
    return hashes


def hash_runs(numbers: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` numbers; equal runs have equal hashes."""
    if length > len(numbers):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(numbers) + 1, dtype=np.uint64)
    np.cumsum(mix(numbers.astype(np.uint64)) * _power_table(_MULTIPLIER, len(numbers))[: len(numbers)], out=sums[1:])
    runs = sums[length:] - sums[: len(sums) - length]
    return runs * _power_table(_INVERSE, len(runs))[: len(runs)]
