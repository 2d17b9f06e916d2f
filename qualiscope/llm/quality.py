"""Document quality by a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.batches import add_columns, portions
from qualiscope.llm.words import BLANK_SEPARATED, find_words, fold, hash_spans, mix, text_buffer

WORD_SLOTS = 1 << 15
BINS = 24
# What the structure of a text is measured by, each in bins of its own.
STRUCTURE = ("bytes", "words", "word_length", "distinct_words", "capitals", "digits", "symbols", "stops", "lines", "foreign")
PORTION_BYTES = 1 << 22


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bin of a share: finer near 0, where most shares lie."""
    share = np.sqrt(part / np.maximum(whole, 1))
    return np.minimum((share * BINS).astype(np.int64), BINS - 1)


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots of all texts, each text's first one, and a row of structure and metadata slots per text."""
    data, rows = text_buffer(texts)
    folded = fold(data, BLANK_SEPARATED)
    starts, first = find_words(folded, rows)
    hashes = hash_spans(folded, starts)
    size, count = np.diff(rows), np.diff(first)

    def holds(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chosen), rows))

    def between(low: str, high: str) -> np.ndarray:
        return (data >= ord(low)) & (data <= ord(high))

    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], dtype=np.int64)
    capitals, digits = between("A", "Z"), between("0", "9")
    stops = (data == ord(".")) | (data == ord(","))
    symbols = between("!", "~") & ~capitals & ~digits & ~between("a", "z") & ~stops
    logs = [np.minimum((2 * np.log2(1 + x)).astype(np.int64), BINS - 1) for x in (size / 16, count / 4)]
    columns = [
        *logs,
        np.minimum((2 * size / np.maximum(count, 1)).astype(np.int64), BINS - 1),
        _share_bin(distinct, count),
        _share_bin(holds(capitals), size),
        _share_bin(holds(digits), size),
        _share_bin(holds(symbols), size),
        _share_bin(holds(stops), size),
        _share_bin(holds(data == ord("\n")), size),
        _share_bin(holds(data >= 0x80), size),
    ]
    for values in metadata:
        hashed = [hash_text(v) for v in values.to_pylist()]
        columns.append(np.array(hashed, dtype=np.int64) % BINS)
    slots = np.stack(columns, axis=1) + WORD_SLOTS + BINS * np.arange(len(columns))
    return (hashes % np.uint64(WORD_SLOTS)).astype(np.int32), first, slots.astype(np.int32)


def hash_text(value) -> int:
    """A number for a metadata value; numbers count by their order of magnitude, null has a value of its own."""
    if value is None:
        return 0
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return 1 + int(2 * np.log2(1 + abs(value))) if np.isfinite(value) else 1
    data = np.frombuffer(str(value).encode(), dtype=np.uint8).astype(np.uint64)
    return int(mix(np.array([np.sum(data * mix(np.arange(1, len(data) + 1)))], dtype=np.uint64))[0] >> np.uint64(2))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's rows of ``values``."""
    out = np.zeros((len(first) - 1, values.shape[1]))
    used = np.flatnonzero(np.diff(first))
    if len(used):
        out[used] = np.add.reduceat(values, first[:-1][used], axis=0)
    return out


@dataclass
class FactorisationMachine:
    """score = bias + sum(w x) + sum over pairs of <v_i, v_j> x_i x_j, through a sigmoid.

    The pairs cost linear time, as their sum is half of
    |sum(v x)|^2 - sum(|v x|^2).
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, words, first, slots):
        """The margin of every text, with the factor sums and word values that gradients need."""
        value = 1 / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
        table = np.column_stack((self.factors, self.weights, np.square(self.factors).sum(axis=1))).astype(np.float32)
        of_words, of_slots = row_sums(table[words], first), table[slots].sum(axis=1, dtype=np.float64)
        sums = value * of_words[:, :-2] + of_slots[:, :-2]
        linear = value[:, 0] * of_words[:, -2] + of_slots[:, -2]
        squares = value[:, 0] ** 2 * of_words[:, -1] + of_slots[:, -1]
        return self.bias + linear + 0.5 * (np.square(sums).sum(axis=1) - squares), sums, value

    def score(self, words, first, slots) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(words, first, slots)[0], -30, 30)))


def train(rows: list, columns: int, rank: int, steps: int, rate: float, penalty: float, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on (word slots, structure slots, label) rows, 256 of them a step."""
    random = np.random.default_rng(seed)
    width = WORD_SLOTS + BINS * columns
    good = np.mean([r[2] for r in rows]) if rows else 0.5
    bias = float(np.log((good + 0.01) / (1.01 - good)))
    model = FactorisationMachine(bias, np.zeros(width), random.normal(0, 0.02, (width, rank)))
    if not rows or good in (0, 1):
        model.factors[:] = 0
        return model
    seen = np.full((width, rank + 1), 1e-3)
    order: list[int] = []
    for _ in range(steps):
        while len(order) < min(256, len(rows)):
            order += random.permutation(len(rows)).tolist()
        chosen, order = [rows[i] for i in order[:256]], order[256:]
        words = np.concatenate([r[0] for r in chosen]).astype(np.int64)
        first = np.cumsum([0, *(len(r[0]) for r in chosen)])
        slots = np.array([r[1] for r in chosen])
        labels = np.array([r[2] for r in chosen])
        margin, sums, value = model.parts(words, first, slots)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(chosen)
        step = np.zeros((width, rank + 1))
        of = np.repeat(np.arange(len(chosen)), np.diff(first))
        for index, owner, x in (
            (words, of, value[of, 0]),
            (slots.ravel(), np.repeat(np.arange(len(chosen)), slots.shape[1]), np.ones(slots.size)),
        ):
            pull = error[owner] * x
            step[:, rank] += np.bincount(index, pull, minlength=width)
            own = np.bincount(index, pull * x, minlength=width)
            for k in range(rank):
                step[:, k] += np.bincount(index, pull * sums[owner, k], minlength=width) - own * model.factors[:, k]
        touched = np.flatnonzero(step.any(axis=1))
        step = step[touched]
        step += penalty * np.column_stack((model.factors[touched], model.weights[touched]))
        seen[touched] += step**2
        step *= rate / np.sqrt(seen[touched])
        model.factors[touched] -= step[:, :rank]
        model.weights[touched] -= step[:, rank]
        model.bias -= rate * float(error.sum())
    return model


def _inputs(docs: DataFrame, text_col: str, metadata: tuple[str, ...]) -> list:
    return [F.col(f"`{text_col}`").cast("string").alias("text"), *(F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(metadata))]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    label_col: str = "quality",
    text_col: str = "text",
    metadata: tuple[str, ...] = (),
    sample: int = 8000,
    rank: int = 6,
    steps: int = 250,
    rate: float = 0.05,
    penalty: float = 1e-5,
) -> FactorisationMachine:
    """Learn what distinguishes texts labelled 1 from texts labelled 0.

    Learns from about ``sample`` labelled documents, picked by a hash of their
    id; only their ids are sent to the scan and only their features come back.
    Labels other than 0 and 1 are left out.  Without labels of both kinds every
    text gets the same score.
    """
    known = labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label"))
    known = known.filter("doc is not null and label in (0, 1)").groupBy("doc").agg(F.max("label").alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    known = known.limit(2 * sample)  # a bound on the broadcast that the hash keeps clear of
    texts = docs.select(F.col(id_col).alias("doc"), *_inputs(docs, text_col, metadata))
    texts = texts.join(F.broadcast(known), "doc").drop("doc")

    def measure(batches):
        for batch in portions(batches, text=0, size=PORTION_BYTES):
            words, first, slots = features(batch.column(0), batch.columns[1:-1])
            lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(words))
            wide = pa.FixedSizeListArray.from_arrays(pa.array(slots.ravel()), slots.shape[1]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, wide, batch.column(batch.num_columns - 1)], names=["words", "slots", "label"])

    found = texts.mapInArrow(measure, "words array<int>, slots array<int>, label int").toArrow()
    rows = [
        (np.asarray(w.values), np.asarray(s.values), y)
        for w, s, y in zip(found["words"], found["slots"], found["label"].to_pylist())
    ]
    rows.sort(key=lambda r: (len(r[0]), r[0].tobytes(), r[2]))  # the same order whatever task was first
    return train(rows, len(STRUCTURE) + len(metadata), rank, steps, rate, penalty)


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    *,
    text_col: str = "text",
    metadata: tuple[str, ...] = (),
    score: str = "score",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the probability that a text is a good one, from 0 to 1.

    Every text gets a score from its whole length; null counts as empty, and an
    empty text is judged by its structure alone.  ``metadata`` names the columns
    given when the model was fitted.  The columns in ``keep`` (all by default)
    are kept; a column named like the new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts, *values):
        return [pa.array(shared.value.score(*features(texts, list(values))))]

    inputs = [F.col(f"`{c}`") for c in metadata]
    return add_columns(docs, text_col, judge, {score: "double"}, keep=keep, inputs=inputs, size=PORTION_BYTES)
