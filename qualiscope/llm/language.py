"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.batches import add_columns
from qualiscope.llm.words import LETTERS, find_words, fold, hash_spans, hash_words, member, text_buffer

UNDETERMINED = "und"

# Characters of a word whose n-grams are taken at once.
STRETCH = 200

# Text scored at once, and unseen words whose evidence a Python worker keeps before it starts anew.
PORTION_BYTES = 1 << 22
MET_WORDS = 500_000


@dataclass
class LanguageModel:
    """Per-language evidence of words and of character n-grams.

    ``word_hashes`` is sorted; row ``i`` of ``word_scores`` holds the log
    probability of each language given that word, at equal language shares.
    ``grams`` maps an n-gram to such a row.
    """

    languages: list[str]
    word_hashes: np.ndarray
    word_scores: np.ndarray
    grams: dict[str, np.ndarray]
    longest: int

    def unseen(self, word: str) -> np.ndarray:
        """Evidence of a word outside the vocabulary: its longest known n-grams."""
        framed = f" {word} "
        for n in range(min(self.longest, len(framed)), 0, -1):
            found = [self.grams[g] for i in range(len(framed) - n + 1) if (g := framed[i : i + n]) in self.grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def unseen_many(self, hashes: np.ndarray, spell: Callable[[np.ndarray], Iterator[str]]) -> np.ndarray:
        """Evidence of distinct words outside the vocabulary, by their sorted hashes.

        ``spell`` gives the words at some of their places; those met before aren't scored again.
        """
        met, scores = getattr(self, "met", (np.zeros(0, dtype=np.uint64), np.zeros((0, len(self.languages)))))
        if len(met) > MET_WORDS:
            met, scores = met[:0], scores[:0]
        known, _ = member(hashes, met)
        new = np.flatnonzero(~known)
        if len(new):
            found = np.array([self.unseen(w) for w in spell(new)]).reshape(len(new), len(self.languages))
            place = np.searchsorted(met, hashes[new])
            met, scores = np.insert(met, place, hashes[new]), np.insert(scores, place, found, axis=0)
        self.met = met, scores
        return scores[np.searchsorted(met, hashes)]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every text."""
        column = pc.utf8_lower(column.cast(pa.large_string()))
        data, rows = text_buffer(column)
        folded = fold(data, LETTERS)
        starts, first = find_words(folded, rows)
        hashes = hash_spans(folded, starts)
        of = np.repeat(np.arange(len(column)), np.diff(first))
        total = np.zeros((len(column), len(self.languages)))
        if len(hashes) and self.languages:
            at = np.minimum(np.searchsorted(self.word_hashes, hashes), max(len(self.word_hashes) - 1, 0))
            known = self.word_hashes[at] == hashes if len(self.word_hashes) else np.zeros(len(hashes), dtype=bool)
            distinct, one, which = np.unique(hashes[~known], return_index=True, return_inverse=True)
            begins = starts[~known][one]
            new = self.unseen_many(distinct, lambda some: (_word(data, folded, int(s)) for s in begins[some]))
            for k in range(len(self.languages)):
                total[:, k] = np.bincount(of[known], self.word_scores[at[known], k], minlength=len(column))
                total[:, k] += np.bincount(of[~known], new[which, k], minlength=len(column))
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        # A text's evidence counts as that of ten words at most, or every long text would score 1.
        total *= np.minimum(1, 10 / np.maximum(np.diff(first), 1))[:, None]
        shares = np.exp(total - total.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        named = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), letters.tolist())]
        return named, np.where(letters, shares[np.arange(len(best)), best], 0.0)


def _word(data: np.ndarray, folded: np.ndarray, start: int) -> str:
    """The word that begins at a byte."""
    end, reach = start, 64
    while True:
        gap = np.flatnonzero(folded[start : start + reach] == 0)
        end = start + int(gap[0]) if len(gap) else min(start + reach, len(folded))
        if len(gap) or start + reach >= len(folded):
            return data[start:end].tobytes().decode("utf-8", "ignore")
        reach *= 4


def _evidence(counts: pd.DataFrame, item: str, languages: list[str], totals: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Rows of log language shares from columns ``item``, ``lang`` and ``n``."""
    table = counts.pivot_table(index=item, columns="lang", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=languages, fill_value=0)
    rates = (table.to_numpy(dtype=np.float64) + 0.5) / (totals + 0.5 * max(len(table), 1))
    return table.index.tolist(), np.log(rates / rates.sum(axis=1, keepdims=True))


def fit_language_model(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    documents_per_language: int = 500,
    vocabulary: int = 100_000,
    ngrams: int = 60_000,
    longest: int = 5,
) -> LanguageModel:
    """Learn word and n-gram frequencies of each language.

    Learns from about ``documents_per_language`` texts of each language, picked
    by a hash of the text, and keeps the ``vocabulary`` most frequent (language,
    word) pairs and the ``ngrams`` most frequent (language, n-gram) pairs, so
    the model's size has a bound that doesn't depend on the corpus.  Rows
    without text or language teach nothing.
    """
    texts = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    texts = texts.filter("lang is not null and text is not null")
    shares = [
        F.when(F.col("lang") == row["lang"], F.lit(min(1.0, documents_per_language / row["count"])))
        for row in texts.groupBy("lang").count().collect()
    ]
    if not shares:
        return LanguageModel([], np.zeros(0, dtype=np.uint64), np.zeros((0, 0)), {}, longest)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = texts.filter(draw < F.coalesce(*shares))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word"))
    words = words.filter("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    words = words.persist()
    try:
        top = words.orderBy(F.desc("n"), "lang", "word").limit(vocabulary).toPandas()
        framed = words.select("lang", "n", F.concat(F.lit(" "), "word", F.lit(" ")).alias("w"))
        # Without spaces between words, one can be as long as a text.  It is cut into
        # stretches that overlap, so that each n-gram begins in just one.
        stretch = F.expr(f"explode(transform(sequence(0, (length(w) - 1) div {STRETCH}), s -> struct(s as s, substring(w, int(s * {STRETCH} + 1), {STRETCH + longest - 1}) as w)))")
        framed = framed.select("lang", "n", stretch.alias("part")).select("lang", "n", "part.*")
        cut = f"""flatten(transform(sequence(1, {longest}), k -> filter(
            transform(sequence(1, least({STRETCH}, greatest(length(w) - k + 1, 1))), i -> substring(w, i, k)),
            g -> s = 0 or length(g) = k)))"""
        grams = framed.select("lang", "n", F.explode(F.expr(cut)).alias("gram"))
        grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        grams = grams.orderBy(F.desc("n"), "lang", "gram").limit(ngrams).toPandas()
        totals = {row["lang"]: row["n"] for row in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    finally:
        words.unpersist()
    languages = sorted(totals)
    sizes = np.array([totals[x] for x in languages], dtype=np.float64)
    names, scores = _evidence(top, "word", languages, sizes)
    hashes, first = hash_words(pa.array(names, pa.string()), LETTERS)
    # Words that hold other characters than the hash sees would shift the rows.
    single = np.diff(first) == 1
    hashes, scores = hashes[first[:-1][single]], scores[single]
    order = np.argsort(hashes)
    pieces, weights = _evidence(grams, "gram", languages, sizes)
    return LanguageModel(languages, hashes[order], scores[order], dict(zip(pieces, weights)), longest)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    lang_pred: str = "lang_pred",
    score: str = "score",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's most likely language and a score from 0 to 1.

    A null or empty text and one without any letter get ``und`` and 0, and so
    does every text if the model knows no language.  The columns in ``keep``
    (all by default) are kept as they are; columns named like the two new ones
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts):
        languages, scores = shared.value.predict(texts)
        return [pa.array(languages, pa.string()), pa.array(scores)]

    return add_columns(docs, text_col, predict, {lang_pred: "string", score: "double"}, keep=keep, size=PORTION_BYTES)
