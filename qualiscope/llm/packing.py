"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.batches import add_columns, runs
from qualiscope.llm.storage import stored
from qualiscope.llm.words import BLANK_SEPARATED_EXACT, find_words, fold, hash_spans, text_buffer

# Pieces that one task packs together.  Each such group wastes less than a
# sequence at its end, so larger groups would save next to nothing.
GROUP_PIECES = 50_000
WORDS_AT_ONCE = 500

# Classes of free room by which bins are looked up.
FREE_CLASSES = 1024

# Tokens of known words that a Python worker keeps before it starts anew.
KNOWN_TOKENS = 4_000_000

# ASCII letters, digits and other marks, between which words are cut.  The
# apostrophe is in none, as it starts suffixes like 's, nor is the bar of
# special tokens like <|endoftext|>.
KINDS = np.array(
    [0 if i > 127 or c.isspace() or c in "'|" else 1 if c.isalpha() else 2 if c.isdigit() else 3 * c.isprintable() for i, c in enumerate(map(chr, range(256)))],
    dtype=np.uint8,
)


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class KnownWords:
    """Token ids of the words met so far, found by the words' hashes."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted
        self.begin = self.size = np.zeros(0, dtype=np.int32)  # place in ``ids``
        self.ids = np.zeros(0, dtype=np.uint32)

    def find(self, hashes: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's tokens begin in ``ids``, and how many it has.

        ``hashes`` are sorted and distinct; ``spell`` gives the words at some of their places.
        """
        if len(self.ids) > KNOWN_TOKENS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, 0)[place] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            ids, size = self.encode(spell(new))
            begin = len(self.ids) + np.cumsum(size) - size
            self.ids = np.append(self.ids, ids)
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.begin = np.insert(self.begin, place[new], begin)
            self.size = np.insert(self.size, place[new], size)
            place = np.searchsorted(self.hashes, hashes)
        return self.begin[place].astype(np.int64), self.size[place].astype(np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one after the other, and how many each word has."""
        return encode_words(words, self.tokenizer)


@lru_cache(maxsize=1)
def known_words(path: str) -> KnownWords:
    return KnownWords(load_tokenizer(path))


def encode_words(words: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, one after the other, and how many each word has.

    Many words are encoded as one text, as a call costs more than a word's tokens;
    a token's place in that text tells whose it is.
    """
    ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        group = words[at : at + WORDS_AT_ONCE]
        coded = tokenizer.encode(" ".join(group), add_special_tokens=False)
        begins = np.cumsum([0, *(len(w) + 1 for w in group[:-1])])
        places = np.array([start for start, _ in coded.offsets], dtype=np.int64)
        ids.append(np.array(coded.ids, dtype=np.uint32))
        sizes.append(np.bincount(np.searchsorted(begins, places, side="right") - 1, minlength=len(group)))
    return np.concatenate(ids), np.concatenate(sizes)


def tokenize(texts: pa.Array, known: KnownWords, end_token: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end_token`` if there is one, and each text's first one.

    For tokenizers whose tokens never span white space, nor ASCII letters,
    digits and marks together: every distinct word between those is encoded once.
    """
    data, rows = text_buffer(texts)
    exact = fold(data, BLANK_SEPARATED_EXACT)
    starts, first = find_words(exact, rows, KINDS)
    distinct, one, which = np.unique(hash_spans(exact, starts), return_index=True, return_inverse=True)
    ends = np.append(starts[1:], len(data))
    whole = data.tobytes()

    def spell(some: np.ndarray) -> list[str]:
        places = one[some]
        return [whole[a:b].rstrip().decode("utf-8", "replace") for a, b in zip(starts[places].tolist(), ends[places].tolist())]

    begin, sizes = known.find(distinct, spell)
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    ends = np.append(0, ends)[first]  # tokens before each text, end tokens aside
    source = np.arange(int(lengths.sum())) + np.repeat(begin[which] - (np.cumsum(lengths) - lengths), lengths)
    if end_token is None:
        return known.ids[source], ends
    ids = np.full(int(lengths.sum()) + len(texts), end_token, dtype=np.uint32)
    place = np.ones(len(ids), dtype=bool)
    place[ends[1:] + np.arange(len(texts))] = False
    ids[place] = known.ids[source]
    return ids, ends + np.arange(len(ends))


def pieces(texts: pa.Array, known: KnownWords, end_token: int, capacity: int) -> pa.Array:
    """Each text's pieces of at most ``capacity`` tokens, with a checksum of their ids."""
    ids, first = tokenize(texts, known, end_token)
    ids = ids.astype("<u4")
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        cuts = range(a, b, capacity)
        out.append([(n, c - a, min(capacity, b - c), zlib.crc32(ids[c : min(c + capacity, b)])) for n, c in enumerate(cuts)])
    numbers = np.array([p for o in out for p in o], dtype=np.int64).reshape(-1, 4)
    offsets = np.cumsum([0, *map(len, out)]).astype(np.int32)
    columns = [pa.array(numbers[:, 0].astype(np.int32)), *(pa.array(numbers[:, k]) for k in (1, 2, 3))]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"]))


class Bins:
    """Bins of one capacity, found by their free room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []  # lengths in each bin
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0  # bit f is set if some bin has f tokens free

    def _place(self, number: int, free: int) -> None:
        self.free[number] = free
        self.by_free[free].add(number)
        self.rooms |= 1 << free

    def change(self, number: int, remove: tuple[int, ...] = (), add: tuple[int, ...] = ()) -> None:
        free = self.free[number]
        self.by_free[free].discard(number)
        if not self.by_free[free]:
            self.rooms &= ~(1 << free)
        for length in remove:
            self.items[number].remove(length)
        self.items[number].extend(add)
        self._place(number, free + sum(remove) - sum(add))

    def best_fit(self, length: int, other_than: int = -1) -> int | None:
        """The fullest bin that still has room for ``length``."""
        rooms = self.rooms >> length << length
        while rooms:
            free = (rooms & -rooms).bit_length() - 1
            fit = min((b for b in self.by_free[free] if b != other_than), default=None)
            if fit is not None:
                return fit
            rooms &= rooms - 1
        return None

    def add(self, length: int) -> None:
        number = self.best_fit(length)
        if number is None:
            number = len(self.items)
            self.items.append([])
            self.free.append(0)
            self._place(number, self.capacity)
        self.change(number, add=(length,))


class Takers:
    """Which bins can take a piece of a given length and be fuller than before.

    A bin takes a piece for nothing, or for one or two of its own that are
    shorter together, if its free room is enough for the difference.
    """

    def __init__(self, bins: Bins):
        self.bins = bins
        self.step = bins.capacity // FREE_CLASSES + 1
        # Bins per class of free room that can take each length.
        self.counts = np.zeros((bins.capacity // self.step + 1, bins.capacity + 1), dtype=np.int32)
        # Per free room: the bins by what they take, as a number whose bit n stands for length n.
        self.alike: list[dict[int, set[int]]] = [{} for _ in range(bins.capacity + 1)]
        self.takes = [0] * len(bins.items)
        for number in range(len(bins.items)):
            self.enter(number)

    def _count(self, number: int, by: int) -> None:
        size = self.bins.capacity + 1
        bits = np.frombuffer(self.takes[number].to_bytes(size // 8 + 1, "little"), dtype=np.uint8)
        self.counts[self.bins.free[number] // self.step] += by * np.unpackbits(bits, count=size, bitorder="little").view(np.int8)

    def enter(self, number: int) -> None:
        free, items = self.bins.free[number], self.bins.items[number]
        if not free or not items:
            return
        one, two = 0, 0
        for length in items:
            two |= one << length
            one |= 1 << length
        takes, width = (1 | one | two) << 1, 1
        while width < free:
            more = min(width, free - width)
            takes |= takes << more
            width += more
        self.takes[number] = takes & ((2 << self.bins.capacity) - 1)
        self.alike[free].setdefault(self.takes[number], set()).add(number)
        self._count(number, 1)

    def leave(self, number: int) -> None:
        free, takes = self.bins.free[number], self.takes[number]
        if not free or not self.bins.items[number]:
            return
        self._count(number, -1)
        self.alike[free][takes].discard(number)
        if not self.alike[free][takes]:
            del self.alike[free][takes]

    def find(self, length: int, source: int) -> int | None:
        """The emptiest bin that can take ``length`` from ``source`` and isn't emptier than it.

        That one gains most, so the search takes fewer steps than with the fullest.
        """
        most = self.bins.free[source]
        for row in np.flatnonzero(self.counts[: most // self.step + 1, length])[::-1].tolist():
            for free in range(min((row + 1) * self.step - 1, most), row * self.step - 1, -1):
                for takes, numbers in self.alike[free].items():
                    if takes >> length & 1:
                        for number in numbers:
                            if number != source:
                                return number
        return None


def in_return(items: list[int], length: int, free: int) -> tuple[int, ...]:
    """The shortest of none, one or two pieces that make room for ``length``; they are shorter than it."""
    if length <= free:
        return ()
    ordered = sorted(items)
    found = []
    for place, one in enumerate(ordered):
        if length - free <= one < length:
            found.append((one,))
        second = bisect_left(ordered, length - free - one, place + 1)
        if second < len(ordered) and one + ordered[second] < length:
            found.append((one, ordered[second]))
    return min(found, key=sum)


def improve(bins: Bins) -> None:
    """Empty bins by local search: each step makes a fuller bin fuller at the cost of an emptier one.

    One piece is moved, exchanged for a shorter one, or exchanged for two that
    are shorter together.  Every such step raises the sum of squared fills, so
    the search ends: when no step is left between any two bins, or when the
    pieces couldn't fit into fewer bins.
    """
    used = sum(map(bool, bins.items))
    least = -(-sum(map(sum, bins.items)) // bins.capacity)
    if used == least:
        return
    takers, moved = Takers(bins), True
    while moved:
        moved = False
        underfull = [b for b in range(len(bins.items)) if bins.items[b] and bins.free[b]]
        for source in sorted(underfull, key=lambda b: (-bins.free[b], b)):
            while _step(bins, takers, source):
                moved = True
            used -= not bins.items[source]
            if used == least:
                return


def _step(bins: Bins, takers: Takers, source: int) -> bool:
    for length in sorted(set(bins.items[source]), reverse=True):
        target = takers.find(length, source)
        if target is not None:
            back = in_return(bins.items[target], length, bins.free[target])
            takers.leave(source)
            takers.leave(target)
            bins.change(source, remove=(length,), add=back)
            bins.change(target, remove=back, add=(length,))
            takers.enter(source)
            takers.enter(target)
            return True
    return False


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length: best fit in falling order, then local search."""
    bins = Bins(capacity)
    order = np.argsort(-lengths, kind="stable")
    for length in lengths[order].tolist():
        bins.add(length)
    improve(bins)
    waiting: dict[int, list[int]] = {}
    for index in order[::-1].tolist():
        waiting.setdefault(int(lengths[index]), []).append(index)
    bin_of, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    number = 0
    for items in bins.items:
        at = 0
        for length in items:
            index = waiting[length].pop()
            bin_of[index], offset[index] = number, at
            at += length
        number += bool(items)
    return bin_of, offset


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer: str | None = None,
    end_token: int = 1,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Lay out all documents in sequences of at most ``capacity`` tokens.

    A document is its text's tokens and ``end_token``.  Only documents longer
    than a sequence are cut, into full pieces and a last shorter one.  Returns
    per piece: the document's id, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32`` (checksum of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place in
    the sequence, without gaps from 0).

    ``tokenizer`` is the path of a tokenizer file that every machine can read,
    of a kind that splits at white space and between ASCII letters, digits and
    marks; by default ``word_bpe_49k.json`` in
    the folder ``TOKENIZER_DIR`` names.  Null and empty texts are just the end
    token.  Repeated rows are packed as often as they occur.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(texts):
        return [pieces(texts, known_words(path), end_token, capacity)]

    kind = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
    cut_up = add_columns(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), "text", cut, {"pieces": kind}, keep=("doc",))
    parts = stored(cut_up.select("doc", F.explode("pieces").alias("p")).select("doc", "p.*"), "packing-pieces")

    groups = parts.count() // GROUP_PIECES + 1
    grouped = parts.withColumn("group", F.pmod(F.xxhash64("doc", "piece", "ids_crc32", F.rand(seed=1)), F.lit(groups)))

    def fill(batches):
        for table in runs(batches, "group"):
            bins, offsets = pack(table["length"].to_numpy(), capacity)
            numbers = bins * groups + table["group"].to_numpy()
            table = table.drop_columns(["group"]).append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))
            yield from table.to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema)
    packed = grouped.repartition(groups, "group").sortWithinPartitions("group", "length", "doc", "piece")
    return packed.mapInArrow(fill, f"{schema}, sequence_id long, offset long").withColumnRenamed("doc", id_col)
