"""Helpers for jobs that stream partitions through Python as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that a Python worker takes at once.  What is computed from its words takes
# many times as much memory, and a worker gives little of that back afterwards.
PORTION_BYTES = 1 << 22


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a stream sorted by the integer column ``key`` into one table per key value.

    Only the current key's rows are held, also where they span batches.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(keys)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(keys)]):
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def portions(batches: Iterator[pa.RecordBatch], text: int, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece have about ``size`` bytes, or are one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            done = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def add_columns(
    docs: DataFrame,
    text_col: str,
    function: Callable[..., list],
    fields: dict[str, str],
    *,
    keep: Sequence[str] | None = None,
    inputs: Sequence = (),
    size: int = PORTION_BYTES,
    as_text: bool = True,
) -> DataFrame:
    """Add what ``function`` computes from the texts, a bounded portion at a time.

    ``function`` takes the texts as a string array and one array per column of
    ``inputs``, and returns an array for each of ``fields`` (name to type).
    ``keep`` names the columns to keep, all by default; a column named like a
    new one is replaced.  The kept columns travel in one struct, so no name in
    the data can clash with the ones used here.  With ``as_text`` off, the column
    keeps its own binary type.
    """
    new = {name.lower() for name in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    inside = text_col in kept and docs.schema[text_col].dataType.simpleString() == "string"
    given = F.col(f"`{text_col}`")
    text = [] if inside else [(given.cast("string") if as_text else given).alias("text")]
    sent = docs.select(row, *[c.alias(f"input{i}") for i, c in enumerate(inputs)], *text)
    place, others = (kept.index(text_col) if inside else None), [str(i) for i in range(len(inputs))]

    def apply(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1) if place is None else pc.struct_field(batch.column(0), place)
            rows = pa.RecordBatch.from_arrays([texts, *batch.columns[: 1 + len(others)]], names=["text", "row", *others])
            for part in portions(iter([rows]), text=0, size=size):
                yield pa.RecordBatch.from_arrays([part.column(1), *function(part.column(0), *part.columns[2:])], names=names)

    names = ["row", *(f"new{i}" for i in range(len(fields)))]
    types = [f"row {sent.schema['row'].dataType.simpleString()}", *(f"new{i} {t}" for i, t in enumerate(fields.values()))]
    found = sent.mapInArrow(apply, ", ".join(types))
    return found.select("row.*", *[F.col(f"new{i}").alias(name) for i, name in enumerate(fields)])


def keep_rows(docs: DataFrame, text: int, judge: Callable[[DataFrame, str], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs`` whose text meets a condition on columns that ``judge`` adds.

    ``text`` is the place of the text column.  ``judge`` gets the rows under
    neutral column names, so no column of theirs clashes with a new one.
    """
    plain = docs.toDF(*(f"column{i}" for i in range(len(docs.columns))))
    judged = judge(plain, plain.columns[text]).filter(condition)
    return judged.select(*plain.columns).toDF(*docs.columns)
