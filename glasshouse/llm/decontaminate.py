"""Find and remove passages of benchmark items inside documents.

The items' words build a generalised suffix automaton. Documents stream
through it word by word; the automaton's state tells the longest run of words
ending there that occurs in some item. Where that run reaches the window
length, its last words are a passage of an item. Items shorter than the
window count only as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.staging import extend_rows, saved
from glasshouse.llm.words import ALPHANUMERIC, Words, slices, words_of

#: Words of items that one automaton may hold (about 100 MB in a task). More
#: items are searched in several passes, one automaton each.
AUTOMATON_WORDS = 200_000


class PassageAutomaton:
    """Suffix automaton of many word sequences."""

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], window: int):
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        self.window = window
        self.least = min([window, *(len(h) for _, h in items)])
        self.vocabulary = np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64)
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.vocabulary >> np.uint64(44)] = True
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, h).tolist()) for name, h in items]
        for _, word_ids in coded:
            state = 0
            for word in word_ids:
                state = self._extend(state, word)
        self._name_items(coded)

    def _copy(self, state: int, length: int) -> int:
        self.step.append(dict(self.step[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = len(self.step) - 1
        return len(self.step) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.step[state].get(word) == old:
            self.step[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``; return the state of the longer run."""
        known = self.step[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            split = self._copy(known, self.length[last] + 1)
            self._redirect(last, word, known, split)
            return split
        self.step.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new = len(self.step) - 1
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            if self.length[target] != self.length[state] + 1:
                split = self._copy(target, self.length[state] + 1)
                self._redirect(state, word, target, split)
                target = split
            self.link[new] = target
        return new

    def _name_items(self, coded: list[tuple[str | None, list[int]]]) -> None:
        """Note at each state which items hold its window, and which short
        items end there."""
        w = self.window
        self.holders: dict[int, set] = {}
        short: dict[int, list] = {}
        for name, word_ids in coded:
            state, size = 0, min(w, len(word_ids))
            for i, word in enumerate(word_ids):
                state = self.step[state][word]
                if i + 1 >= size:
                    top = self._ancestor(state, size)
                    if size == w:
                        self.holders.setdefault(top, set()).add(name)
                    else:
                        short.setdefault(top, []).append((size, name))
        self.tops = {}
        self.short: list[tuple] = [()] * len(self.step)
        if short:
            for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
                self.short[state] = (*short.get(state, ()), *self.short[self.link[state]])

    def _ancestor(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def runs(self, words: Words) -> Iterable[tuple[int, int]]:
        """Stretches of item words, inside one text, long enough to hold a passage."""
        known = self._seen[words.hashes >> np.uint64(44)]
        maybe = np.flatnonzero(known)
        if not len(maybe):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes[maybe]), len(self.vocabulary) - 1)
        maybe = maybe[self.vocabulary[at] == words.hashes[maybe]]
        if not len(maybe):
            return
        owner = np.searchsorted(words.first, maybe, side="right")
        new = np.flatnonzero((np.diff(maybe) != 1) | (np.diff(owner) != 0)) + 1
        lows, highs = maybe[np.concatenate(([0], new))], maybe[np.concatenate((new - 1, [len(maybe) - 1]))] + 1
        for i in np.flatnonzero(highs - lows >= self.least):
            yield int(lows[i]), int(highs[i])

    def passages(self, words: Words) -> Iterable[tuple[int, int, set]]:
        """(first word, end, names of items) of every occurrence found."""
        step, link, length, w = self.step, self.link, self.length, self.window
        for low, high in self.runs(words):
            state, matched = 0, 0
            for i, word in enumerate(np.searchsorted(self.vocabulary, words.hashes[low:high]).tolist(), low + 1):
                while state and word not in step[state]:
                    state = link[state]
                    matched = length[state]
                if word in step[state]:
                    state = step[state][word]
                    matched += 1
                if matched >= w:
                    top = self.tops.get(state)
                    if top is None:
                        top = self.tops[state] = self._ancestor(state, w)
                    if top in self.holders:
                        yield i - w, i, self.holders[top]
                for size, name in self.short[state]:
                    if size <= matched:
                        yield i - size, i, {name}


def _parts(items: DataFrame) -> int:
    """How many automata the items need; a word takes at least two bytes with
    its separator."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // (2 * AUTOMATON_WORDS)))


def _automaton(items: DataFrame, part: int, parts: int, window: int) -> PassageAutomaton:
    """The automaton of one share of the items, small enough for the driver."""
    rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
    texts = words_of(pa.array([r.text for r in rows], pa.string()), ALPHANUMERIC)
    return PassageAutomaton(
        ((r.item, texts.hashes[texts.first[i]: texts.first[i + 1]]) for i, r in enumerate(rows)), window)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
    keep: list[str] | None = None,
) -> DataFrame:
    """Mark the words of each document that belong to passages of items.

    Words are runs of digits, letters and non-ASCII characters, ASCII letters
    in lower case. Adds ``n_words``, ``spans`` (runs of marked words as
    ``start``, ``end``, counted from 0) and ``items`` (ids, as sorted strings,
    of items with a passage in the document). A null or empty text has no
    words. Items without words match nothing; items without an id mark words
    but are not listed. Every row of ``docs`` comes back once, repeated or not.
    """
    fields = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    parts = _parts(items)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "spans", "items")]
    out = docs
    for k in range(parts):
        shared = docs.sparkSession.sparkContext.broadcast(_automaton(items, k, parts, window))
        last = k == parts - 1
        earlier = ["spans", "items"] if k else []

        def work(texts: pa.Array, rows: pa.Array, shared=shared, earlier=bool(k)) -> dict[str, pa.Array]:
            before = rows.field("found").to_pylist() if earlier else None
            counts, spans, names = [], [], []
            for low, part in slices(texts):
                words = words_of(part, ALPHANUMERIC)
                found: dict[int, tuple[list, set]] = {}
                for start, end, holders in shared.value.passages(words):
                    doc = int(np.searchsorted(words.first, start, side="right")) - 1
                    marks, ids = found.setdefault(doc, ([], set()))
                    marks.append((start - int(words.first[doc]), end - int(words.first[doc])))
                    ids |= holders
                counts.append(words.counts)
                for doc in range(len(part)):
                    marks, ids = found.get(doc, ((), ()))
                    if before and before[low + doc]:
                        marks = [*marks, *((s["start"], s["end"]) for s in before[low + doc]["spans"])]
                        ids = {*ids, *before[low + doc]["items"]}
                    spans.append(_joined(marks))
                    names.append(sorted(i for i in ids if i is not None))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return {"n_words": pa.array(np.concatenate(counts), pa.int64()), "spans": pa.array(spans, kind),
                    "items": pa.array(names, pa.list_(pa.string()))}

        columns = kept if last else [*dict.fromkeys([*kept, text_col])]
        if earlier:
            out = out.withColumn("found", F.struct(*earlier)).drop(*earlier)
            columns = [*columns, "found"]
        out = extend_rows(out, text_col, work, fields, columns, ("found",) if earlier else ())
        if earlier:
            out = out.drop("found")
        if not last:
            out = saved(out, "passages")
    return out


def _joined(marks: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching marks as separate runs."""
    runs: list[dict[str, int]] = []
    for start, end in sorted(marks):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": start, "end": end})
    return runs


def remove_passages(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Documents without the passages of items.

    A document of which passages cover more than ``max_coverage`` of the words
    is dropped. From others the passages are cut, from their first to their
    last word; the text around them stays as it is. Rows without passages
    come back unchanged, those with a null text included.
    """
    # Numbered names can't clash with those that are added.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = f"c{docs.columns.index(text_col)}"
    found = find_passages(numbered, items, text, item_col, window)
    marked = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    left = found.where(marked <= max_coverage * F.col("n_words"))
    return _cut(left, text).select(*numbered.columns).toDF(*docs.columns)


def _cut(found: DataFrame, text_col: str) -> DataFrame:
    def work(texts: pa.Array, rows: pa.Array) -> dict[str, pa.Array]:
        spans = rows.field("spans")
        marked = np.flatnonzero(np.diff(spans.offsets.to_numpy()) > 0)
        if not len(marked):
            return {text_col: texts}
        values = texts.to_pylist()
        for i in marked.tolist():
            words = words_of(texts.slice(i, 1), ALPHANUMERIC)
            data, at, left = words.data.tobytes(), 0, []
            for span in spans[i].as_py():
                left.append(data[at: words.starts[span["start"]]])
                at = int(words.ends[span["end"] - 1])
            values[i] = b"".join([*left, data[at:]]).decode()
        return {text_col: pa.array(values, pa.string())}

    return extend_rows(found, text_col, work, f"`{text_col}` string", given=("spans",))
