"""Benchmark decontamination: find benchmark passages in documents through suffix arrays.

Every bounded portion of the documents is a shard with a suffix array of its
words.  Each suffix of the benchmark is looked up in every shard by binary
search, which gives all places where its first words occur verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.batches import add_columns, keep_rows
from qualiscope.llm.storage import stored
from qualiscope.llm.words import ALPHANUMERIC, hash_runs, hash_words, member

# Benchmark text held in memory at once.  A larger benchmark is searched in several passes.
BENCHMARK_BYTES = 1 << 25

SPANS = "array<struct<start:int,words:int>>"
MATCHES = "array<struct<item:string,start:int,words:int>>"


@dataclass
class BenchmarkSuffixes:
    """The distinct suffixes of some benchmark items, each cut to a window's length.

    ``vocabulary`` is sorted; a word's number is its place there plus 1.
    ``suffixes[n]`` holds the suffixes of ``n`` words as (distinct keys, first
    entry of each in the items, items).  ``pairs`` are the word pairs that
    begin a suffix, and ``None`` if a suffix of one word exists.  ``repeating``
    has the words of the items in which two windows overlap alike.
    """

    names: list
    window: int
    vocabulary: np.ndarray
    suffixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    pairs: np.ndarray | None
    repeating: dict[int, np.ndarray]


def text_keys(numbers: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each start as byte strings that sort like the words' numbers."""
    wide = numbers[starts[:, None] + np.arange(length)].astype(">u4")
    return wide.view(f"S{4 * length}").ravel()


def index_benchmark(names: list, texts: list, window: int) -> BenchmarkSuffixes:
    """Prepare the suffixes of the items to search for."""
    hashes, first = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    numbers = numbers.astype(np.int64) + 1
    counts = np.diff(first)
    lengths = np.minimum(counts, window)
    suffixes = {}
    heads = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        items = np.flatnonzero(lengths == length)
        fits = counts[items] - length + 1
        item = np.repeat(items, fits)
        starts = np.arange(len(item)) - np.repeat(np.cumsum(fits) - fits, fits) + first[:-1][item]
        keys, which = np.unique(text_keys(numbers, starts, length), return_inverse=True)
        entries = np.unique(np.stack((which, item), axis=1), axis=0)
        suffixes[length] = keys, np.searchsorted(entries[:, 0], np.arange(len(keys) + 1)), entries[:, 1]
        if length > 1:
            heads.append(numbers[starts] * (len(vocabulary) + 1) + numbers[starts + 1])
    pairs = None if 1 in suffixes else np.unique(np.concatenate(heads)) if heads else np.zeros(0, dtype=np.int64)
    repeating = {}
    for item in np.flatnonzero(counts).tolist():
        words, part = numbers[first[item] : first[item + 1]], int(lengths[item]) - 1
        if not part or len(np.unique(hash_runs(words, part))) < len(words) - part + 1:
            repeating[item] = words
    return BenchmarkSuffixes(names, window, vocabulary, suffixes, pairs, repeating)


def longest_common(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Place in ``text`` and length of its first longest run of words that ``item`` has too."""
    low, high, place = 0, min(len(text), len(item)), 0
    while low < high:
        middle = (low + high + 1) // 2
        common = np.flatnonzero(np.isin(hash_runs(text, middle), hash_runs(item, middle)))
        if len(common):
            low, place = middle, int(common[0])
        else:
            high = middle - 1
    return place, low


def search(texts: pa.Array, index: BenchmarkSuffixes, spans: pa.Array, matches: pa.Array) -> list[pa.Array]:
    """Word counts, covered stretches and longest matches of a shard's texts, added to those found before."""
    hashes, first = hash_words(texts, ALPHANUMERIC)
    rows = np.arange(len(texts))
    known, at = member(hashes, index.vocabulary)
    # Number 0 stands for words that the benchmark lacks and for the gaps
    # between texts; some more at the end let every suffix have full length.
    numbers = np.zeros(len(hashes) + len(texts) + index.window, dtype=np.int64)
    numbers[np.arange(len(hashes)) + np.repeat(rows, np.diff(first))] = np.where(known, at + 1, 0)
    begin = first + np.arange(len(first))  # each text's first place

    # The shard's suffix array.  Suffixes that no search can reach are left out.
    suffixes = np.flatnonzero(numbers[: len(numbers) - index.window])
    if index.pairs is not None:
        suffixes = suffixes[numbers[suffixes + 1] > 0]
        pair = numbers[suffixes] * (len(index.vocabulary) + 1) + numbers[suffixes + 1]
        suffixes = suffixes[member(pair, index.pairs)[0]]
    keys = text_keys(numbers, suffixes, index.window)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]

    cover = np.zeros(len(numbers) + 1, dtype=np.int32)
    places, items, lengths = [], [], []
    for length, (wanted, entry, item) in index.suffixes.items():
        rest = 4 * (index.window - length)
        low = np.searchsorted(keys, wanted, side="left")
        above = _padded(wanted, 4 * length, rest) if rest else wanted
        high = np.searchsorted(keys, above, side="right")
        found = np.flatnonzero(high > low)
        at = suffixes[_ranges(low[found], high[found])]
        which = np.repeat(found, (high - low)[found])
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        copies = (entry[1:] - entry[:-1])[which]
        items.append(item[_ranges(entry[:-1][which], entry[1:][which])])
        places.append(np.repeat(at, copies))
        lengths.append(np.full(len(places[-1]), length))

    before = spans.flatten()
    of = np.repeat(rows, spans.value_lengths().to_numpy(zero_copy_only=False))
    start = before.field(0).to_numpy(zero_copy_only=False) + begin[of]
    np.add.at(cover, start, 1)
    np.add.at(cover, start + before.field(1).to_numpy(zero_copy_only=False), -1)
    covered = np.concatenate(([0], np.cumsum(cover) > 0, [0])).astype(np.int8)
    turns = np.diff(covered)
    starts, ends = np.flatnonzero(turns > 0), np.flatnonzero(turns < 0)
    of = np.searchsorted(begin, starts, side="right") - 1
    new_spans = _lists(of, len(texts), [pa.array((starts - begin[of]).astype(np.int32)), pa.array((ends - starts).astype(np.int32))], ["start", "words"])

    place, item, length = (np.concatenate([*x, np.zeros(0, dtype=np.int64)]).astype(np.int64) for x in (places, items, lengths))
    order = np.lexsort((place, item))
    place, item, length = place[order], item[order], length[order]
    # Matches of one item that begin at neighbouring words are parts of a longer one,
    # unless the item repeats itself and has them in different places.
    heads = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(item, prepend=-1) != 0))
    words = np.diff(np.append(heads, len(place))) - 1 + length[heads]
    place = place[heads]
    for at in np.flatnonzero(np.isin(item[heads], list(index.repeating))).tolist():
        start = place[at]
        after, words[at] = longest_common(numbers[start : start + words[at]], index.repeating[int(item[heads[at]])])
        place[at] += after
    name = [index.names[i] for i in item[heads].tolist()]
    of = np.searchsorted(begin, place, side="right") - 1
    best: list[dict] = [{m["item"]: m for m in old} for old in matches.to_pylist()]
    for row, match in zip(of.tolist(), zip(name, (place - begin[of]).tolist(), words.tolist())):
        if match[0] is not None and (match[0] not in best[row] or best[row][match[0]]["words"] < match[2]):
            best[row][match[0]] = dict(zip(("item", "start", "words"), match))
    found = pa.array([list(b.values()) for b in best], pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())])))
    return [pa.array(np.diff(first)), new_spans, found]


def _padded(keys: np.ndarray, width: int, rest: int) -> np.ndarray:
    """The keys followed by the highest bytes, to find the end of all that begins with them."""
    wide = np.full((len(keys), width + rest), 255, dtype=np.uint8)
    wide[:, :width] = np.frombuffer(keys.tobytes(), dtype=np.uint8).reshape(len(keys), width)
    return wide.view(f"S{width + rest}").ravel()


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to before its ``high``."""
    sizes = high - low
    return np.arange(int(sizes.sum())) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)


def _lists(of: np.ndarray, rows: int, columns: list[pa.Array], names: list[str]) -> pa.Array:
    """One list of structs per row, from values in the order of their rows."""
    offsets = np.searchsorted(of, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names))


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Find every run of ``window`` benchmark words in every document.

    Words are runs of letters and digits (and of any character beyond ASCII),
    with A-Z lower-cased.  An item of fewer words matches as a whole.  Adds

    * ``n_words``: the document's words;
    * ``spans``: the stretches of words covered by matches, in order;
    * ``matches``: per item found, its id as text and the place and length of
      its longest match, which the item has word for word.

    Null and empty texts have no words and match nothing; so do null and empty
    items.  Items without an id cover words but aren't listed.  Items with the
    same id count as one.  Columns named like the new ones are replaced, and
    ``keep`` limits which others are kept.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    items = items.filter("length(text) > 0")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = int(size // BENCHMARK_BYTES) + 1
    found = docs.withColumns({"spans": F.array().cast(SPANS), "matches": F.array().cast(MATCHES)})
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        index = index_benchmark([r["item"] for r in part], [r["text"] for r in part], window)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        last = number == passes - 1
        found = add_columns(
            found if number == 0 else stored(found, "benchmark-search"),
            text_col,
            lambda texts, spans, matches, shared=shared: search(texts, shared.value, spans, matches),
            {"n_words": "long", "spans": SPANS, "matches": MATCHES},
            keep=keep if last else None,
            inputs=[F.col("spans"), F.col("matches")],
        )
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns only."""
    text = docs.columns.index(options.pop("text_col", "text"))
    return keep_rows(docs, text, lambda d, text: find_benchmark_text(d, items, text_col=text, **options), F.size("spans") == 0)
