"""Byte-pair encoding by an automaton whose arcs are tokens.

Before any merge there is one token per character and any may follow any.  A
merge of ``u`` and ``v`` then changes the automaton by a small gadget: after
``u``, the arc ``v`` is gone, and wherever ``u`` can be read the new token
``uv`` can be read too, after which the same may follow as after ``v``.  Once
all merges are in, every word has exactly one path, and the path's arcs are the
tokens that applying the merges one by one would give.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from qualiscope.llm.batches import add_columns
from qualiscope.llm.packing import KnownWords, load_tokenizer, tokenize

# Words encoded side by side, and the most characters of such a word.  Longer
# ones are encoded one at a time.
WORDS_AT_ONCE = 20_000
SIDE_BY_SIDE = 96
PORTION_BYTES = 1 << 22

START = -1
NEVER = np.iinfo(np.int32).max


def _can_follow(token: int, lost: dict[int, int], parts: dict[int, tuple[int, int]]) -> bool:
    """Whether a state that has lost these arcs still has the one for ``token``.

    A token's arc came with its merge, but only where its first part could be read then.
    """
    until = NEVER
    while lost.get(token, NEVER + 1) > until:
        if token not in parts:
            return True
        until, token = parts[token]
    return False


class Automaton:
    """The transition table of a list of merges, which stand in the order they were learned in.

    Reading token ``t`` leads to state ``t``, whatever came before.  ``lost``
    holds the arcs that gadgets took from a state, as ``state * size + token``
    in order, and ``lost_at`` the merge that did.  A token made by a later
    merge than the one that took its first part is missing as well.  ``steps``
    spells the tokens: from a node by a character to the next node.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[tuple[str, str]], suffix: str = ""):
        self.size = max(vocabulary.values()) + 1
        self.labels = [""] * self.size
        for label, token in vocabulary.items():
            self.labels[token] = label
        self.made_at = np.full(self.size, NEVER, dtype=np.int32)
        self.first_part = np.full(self.size, START, dtype=np.int32)
        # For each state the arcs it has lost, and by which merge.
        gone: dict[int, dict[int, int]] = {}
        parts: dict[int, tuple[int, int]] = {}  # of the tokens made: the merge and its first part
        for rank, (left, right) in enumerate(merges):
            u, v, uv = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if not all(t in parts or len(x.removesuffix(suffix)) == 1 for x, t in ((left, u), (right, v))):
                raise ValueError(f"no merge before {left!r} and {right!r} makes both of them")
            lost = gone.setdefault(u, {})
            if not _can_follow(v, lost, parts):
                continue  # these two never meet, as earlier merges get at them first
            parts[uv] = rank, u
            gone[uv] = gone.get(v, {}).copy()
            lost[v] = rank
        self.made_at[list(parts)] = [rank for rank, _ in parts.values()]
        self.first_part[list(parts)] = [u for _, u in parts.values()]
        states = np.repeat(np.array(list(gone), dtype=np.int64), [len(x) for x in gone.values()])
        keys = states * self.size + np.array([v for arcs in gone.values() for v in arcs], dtype=np.int64)
        order = np.argsort(keys)
        self.lost = keys[order]
        self.lost_at = np.array([rank for arcs in gone.values() for rank in arcs.values()], dtype=np.int32)[order]
        self._spell(vocabulary, set(parts), suffix)

    def _spell(self, vocabulary: dict[str, int], made: set[int], suffix: str) -> None:
        """Number the characters, those that end a word apart, and lay out the tokens as a tree of them."""
        plain = {c: t for c, t in vocabulary.items() if len(c) == 1}
        final = {c: vocabulary[c + suffix] for c in plain if c + suffix in vocabulary} if suffix else plain
        self.character = np.full((2, 1 + max(map(ord, plain), default=0)), START, dtype=np.int64)
        for row, known in enumerate((plain, final)):
            for c, token in known.items():
                self.character[row, ord(c)] = token
        nodes: dict[tuple[int, int], int] = {}
        self.token_at = [START]
        for token in sorted({*plain.values(), *final.values(), *made}):
            label = self.labels[token]
            ends = bool(suffix) and label.endswith(suffix)
            letters = label[: -len(suffix)] if ends else label
            node = 0
            for place, c in enumerate(letters):
                spelled = (final if ends and place == len(letters) - 1 else plain)[c]
                node = nodes.setdefault((node, spelled), len(nodes) + 1)
                if node == len(self.token_at):
                    self.token_at.append(START)
            self.token_at[node] = token
        self.length = np.array([len(x.removesuffix(suffix)) for x in self.labels], dtype=np.int64)
        self.token_at = np.array(self.token_at, dtype=np.int64)
        steps = np.array([(a * self.size + c, node) for (a, c), node in nodes.items()], dtype=np.int64).reshape(-1, 2)
        self.steps, self.step_to = steps[np.argsort(steps[:, 0])].T.copy()

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each token can be read in each state."""
        there = np.ones(len(tokens), dtype=bool)
        left = np.flatnonzero(states != START)
        part, until = tokens[left], np.full(len(left), NEVER)
        while len(left) and len(self.lost):
            keys = states[left] * self.size + part
            at = np.minimum(np.searchsorted(self.lost, keys), len(self.lost) - 1)
            gone = (self.lost[at] == keys) & (self.lost_at[at] <= until)
            there[left[gone]] = False
            on = ~gone & (self.first_part[part] != START)
            left, until, part = left[on], self.made_at[part[on]], self.first_part[part[on]]
        return there

    def encode(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words given as characters, one word after the other, and how many each has."""
        ends = np.cumsum(sizes)
        begins = ends - sizes
        # What has been read up to each place: the token that ends there, which is the state.
        state = np.full(len(letters) + 1 + len(sizes), START, dtype=np.int64)
        place = begins + np.arange(len(sizes))  # one more place per word than it has characters
        for at in range(int(sizes.max()) if len(sizes) else 0):
            alive = np.flatnonzero(sizes > at)
            here = state[place[alive] + at]
            node = np.zeros(len(alive), dtype=np.int64)
            reach = 0
            while len(alive):
                keys = node * self.size + letters[begins[alive] + at + reach]
                step = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
                on = self.steps[step] == keys
                alive, here, node, reach = alive[on], here[on], self.step_to[step[on]], reach + 1
                token = self.token_at[node]
                # A place is reached by one token only, so it needs no second look.
                open_ = np.flatnonzero((token != START) & (state[place[alive] + at + reach] == START))
                fits = open_[self.has_arc(here[open_], token[open_])]
                state[place[alive[fits]] + at + reach] = token[fits]
                longer = sizes[alive] > at + reach
                alive, here, node = alive[longer], here[longer], node[longer]
        # Follow each word's path back from its end.
        found, of = [], []
        words, at = np.flatnonzero(sizes), sizes[sizes > 0]
        while len(words):
            token = state[place[words] + at]
            found.append(token)
            of.append(words)
            at = at - self.length[token]
            words, at = words[at > 0], at[at > 0]
        if not found:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(sizes), dtype=np.int64)
        tokens, of = np.concatenate(found)[::-1], np.concatenate(of)[::-1]
        return tokens[np.argsort(of, kind="stable")].astype(np.uint32), np.bincount(of, minlength=len(sizes))


class AutomatonWords(KnownWords):
    """Tokens of the words met so far, encoded by the automaton of a tokenizer file.

    The file's own rules normalise a text and split it into words.
    """

    def __init__(self, path: str):
        super().__init__(load_tokenizer(path))
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        if stated["decoder"] is not None or model["type"] != "BPE" or model["continuing_subword_prefix"] or model["ignore_merges"]:
            raise ValueError(f"{path}: not a plain byte-pair tokenizer without a decoder")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one word after the other, and how many each has."""
        ids, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            group = words[at : at + WORDS_AT_ONCE]
            whole = " ".join(group)
            # Special tokens stand for themselves, and other white space than blanks splits words.
            if any(s in whole for s in self.special) or len(whole.split()) != len(group):
                coded = [self._pieces(w) for w in group]
                ids += [i for i, _ in coded]
                sizes.append(np.array([len(i) for i, _ in coded], dtype=np.int64))
            else:
                tokens, of = self._pieces(whole)
                ids.append(tokens)
                sizes.append(np.bincount(of, minlength=len(group)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a text, and the blanks before each."""
        for mark, token in self.special.items():
            if mark in text:
                before, _, after = text.partition(mark)
                ids = [self._pieces(before)[0], np.array([token], dtype=np.uint32), self._pieces(after)[0]]
                return np.concatenate(ids), np.zeros(0, dtype=np.int64)
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        if not found:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        pieces = [p for p, _ in found]
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        last = np.zeros(len(codes), dtype=np.int64)
        last[np.cumsum(sizes) - 1] = 1
        letters = self.automaton.character[last, codes]
        blanks = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), dtype=np.uint32) == ord(" "))
        of = np.searchsorted(blanks, [start for _, (start, _) in found])
        # Words of about the same length go side by side.
        long = sizes > SIDE_BY_SIDE
        tokens, counts = self.automaton.encode(letters[np.repeat(~long, sizes)], sizes[~long])
        if not long.any():
            return tokens, np.repeat(of, counts)
        parts, all_counts = np.split(tokens, np.cumsum(counts)[:-1]) if len(counts) else [], np.zeros(len(sizes), dtype=np.int64)
        short, out, ends = iter(parts), [], np.cumsum(sizes)
        for number, (is_long, end, size) in enumerate(zip(long.tolist(), ends.tolist(), sizes.tolist())):
            out.append(self._one(letters[end - size : end]) if is_long else next(short))
            all_counts[number] = len(out[-1])
        return np.concatenate(out), np.repeat(of, all_counts)

    def _one(self, letters: np.ndarray) -> np.ndarray:
        """The tokens of one long word, place by place."""
        a = self.automaton
        if not hasattr(self, "steps"):
            self.steps = dict(zip(a.steps.tolist(), a.step_to.tolist()))
            self.arcs: dict[tuple[int, int], bool] = {}
        letters, tokens = letters.tolist(), a.token_at.tolist()
        state = [START] * (len(letters) + 1)
        for at, here in enumerate(state):
            here, node = state[at], 0
            for to in range(at + 1, len(state)):
                node = self.steps.get(node * a.size + letters[to - 1])
                if node is None:
                    break
                token = tokens[node]
                if token != START and state[to] == START:
                    if (here, token) not in self.arcs:
                        self.arcs[here, token] = bool(a.has_arc(np.array([here]), np.array([token]))[0])
                    if self.arcs[here, token]:
                        state[to] = token
        found, at = [], len(letters)
        while at:
            found.append(state[at])
            at -= int(a.length[state[at]])
        return np.array(found[::-1], dtype=np.uint32)


@lru_cache(maxsize=1)
def automaton_words(path: str) -> AutomatonWords:
    return AutomatonWords(path)


@lru_cache(maxsize=1)
def arc_labels(path: str) -> pa.Array:
    """The label of every token of a tokenizer file; empty where an id isn't used."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    known = stated["model"]["vocab"] | {t["content"]: t["id"] for t in stated["added_tokens"]}
    labels = [""] * (max(known.values()) + 1)
    for label, token in known.items():
        labels[token] = label
    return pa.array(labels, pa.string())


def read_labels(ids: np.ndarray, first: np.ndarray, labels: pa.Array) -> pa.Array:
    """The labels of each text's tokens, with a blank between them."""
    said = pc.take(labels, pa.array(ids.astype(np.int64)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), said), " ")


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(
    docs: DataFrame, *, tokenizer: str | None = None, text_col: str = "text", tokens: str = "tokens", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each text's tokens, as ids in little-endian 32-bit integers one after the other.

    ``tokenizer`` is the path of a tokenizer file that every machine can read,
    of a kind that splits at white space and between ASCII letters, digits and
    marks, and has no decoder; by default ``word_bpe_49k.json`` in the folder
    that ``TOKENIZER_DIR`` names.  Special tokens in a text are read as such.

    Null and empty texts have no tokens.  Repeated rows are encoded each.  The
    columns in ``keep`` (all by default) are kept; one named like the new
    column is replaced.
    """
    path = _path(tokenizer)

    def encode(texts):
        ids, first = tokenize(texts, automaton_words(path), None)
        data = pa.py_buffer(ids.astype("<u4").tobytes())
        return [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(4 * first.astype(np.int64)), data]).cast(pa.binary())]

    return add_columns(docs, text_col, encode, {tokens: "binary"}, keep=keep, size=PORTION_BYTES)


def decode_tokens(
    docs: DataFrame, *, tokenizer: str | None = None, tokens_col: str = "tokens", text: str = "decoded", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the text that tokens stand for: their labels with a blank between them.

    Takes what ``encode_texts`` returns.  As the tokenizer has no decoder, words
    come back in its own spelling, with marks at their ends.  No tokens, or
    null, give an empty text.
    """
    path = _path(tokenizer)

    def decode(column):
        column = column.fill_null(b"").cast(pa.large_binary())
        first = np.append(0, np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))) // 4
        ids = np.frombuffer(b"".join(column.to_pylist()), dtype="<u4")
        return [read_labels(ids, first, arc_labels(path)).cast(pa.string())]

    return add_columns(docs, tokens_col, decode, {text: "string"}, keep=keep, size=PORTION_BYTES, as_text=False)
