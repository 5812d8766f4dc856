"""Find and remove passages of held-out test items in documents.

The items' words form a generalised suffix automaton: a graph that accepts exactly the word runs
that occur in some item.  Reading a document through it gives, at each word, the length of the
longest run ending there that also occurs in an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.memory import tidy

# Letters, digits and everything beyond ASCII are words; A-Z are read as a-z.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
_WORD = re.compile(rb"[^\x20]+")


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class SuffixAutomaton:
    """All word runs of a set of items; runs never reach from one item into the next."""

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int):
        self.width = width
        self.after: list[dict[bytes, int]] = [{}]  # state and next word: state
        self.shorter, self.length = [-1], [0]  # the state of the longest run that ends alike; the longest run of a state
        ends: list[tuple[int, int, int]] = []
        for item, words in items:
            state = 0
            for k, word in enumerate(words):
                state = self._extend(state, word)
                if k + 1 >= width or k + 1 == len(words):
                    ends.append((state, min(width, k + 1), item))
        # The items of which a whole window ends in a state, by the window's length.
        self.windows: list[dict[int, set[int]]] = [{} for _ in self.after]
        for state, size, item in ends:
            while self.length[self.shorter[state]] >= size:
                state = self.shorter[state]
            self.windows[state].setdefault(size, set()).add(item)
        # The nearest state, itself or with shorter runs, that ends a window.
        self.nearest = [-1] * len(self.after)
        for state in sorted(range(1, len(self.after)), key=self.length.__getitem__):
            self.nearest[state] = state if self.windows[state] else self.nearest[self.shorter[state]]

    @classmethod
    def restored(cls, parts: dict) -> SuffixAutomaton:
        """An automaton from its ``vars()``, which tasks can read without this package installed."""
        automaton = cls.__new__(cls)
        vars(automaton).update(parts)
        return automaton

    def _state(self, length: int, after: dict[bytes, int], shorter: int) -> int:
        self.length.append(length)
        self.after.append(after)
        self.shorter.append(shorter)
        return len(self.after) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the run of ``state`` and ``word`` alone, parted from longer runs if need be."""
        old = self.after[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, dict(self.after[old]), self.shorter[old])
        self.shorter[old] = new
        while state >= 0 and self.after[state].get(word) == old:
            self.after[state][word] = new
            state = self.shorter[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.after[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges of a document covered by windows, and the items that these come from."""
        after, shorter, length, nearest = self.after, self.shorter, self.length, self.nearest
        spans, items, state, matched = [], set(), 0, 0
        for k, word in enumerate(words):
            following = after[state].get(word)
            if following is None:
                while following is None and state > 0:
                    state = shorter[state]
                    following = after[state].get(word)
                if following is None:
                    matched = 0
                    continue
                matched = length[state]
            state = following
            matched += 1
            at, longest = nearest[state], 0
            while at > 0:
                for size, found in self.windows[at].items():
                    if size <= matched:
                        items |= found
                        longest = max(longest, size)
                at = nearest[shorter[at]]
            if longest:
                start = k + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, k + 1))
        return spans, items


def _blocks(items: DataFrame, width: int, block_words: int) -> Iterator[SuffixAutomaton]:
    """Automata of at most ``block_words`` words (or one item), built one after another."""
    block, held = [], 0
    for item, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).where("item_id is not null").toLocalIterator():
        words = words_of(text)
        if block and held + len(words) > block_words:
            yield SuffixAutomaton(block, width)
            block, held = [], 0
        if words:
            block.append((item, words))
            held += len(words)
    yield SuffixAutomaton(block, width)


def _merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


FOUND = "n_words long, hits array<struct<start: int, end: int>>, items array<bigint>"


def find_items(docs: DataFrame, items: DataFrame, width: int = 10, block_words: int = 1_000_000) -> DataFrame:
    """Add to every document the word ranges that also occur in items, and which items those are.

    A window is ``width`` consecutive words of an item, or a whole item of fewer words; ``hits``
    are the merged ranges of words inside windows (end exclusive), ``items`` the sorted ids of items with a
    window in the document, ``n_words`` its words.  Null and empty texts have none, and items
    without words or id occur nowhere.  Rows and other columns stay as they are.

    Items are broadcast in automata of a bounded number of words.  Test sets larger than that are
    matched in several passes, each adding to what the earlier ones found.
    """
    kept = [f for f in docs.schema if f.name not in ("n_words", "hits", "items")]
    docs = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.lit(None).cast("array<struct<start: int, end: int>>").alias("hits"),
                       F.lit(None).cast("array<bigint>").alias("items"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [FOUND])
    names = [f.name for f in kept]
    for number, automaton in enumerate(_blocks(items, width, block_words)):
        shared = docs.sparkSession.sparkContext.broadcast(vars(automaton))

        def run(batches, shared=shared):
            passages = SuffixAutomaton.restored(shared.value)
            for batch in batches:
                sizes, hits, found = [], [], []
                for text, old_hits, old_items in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                                     batch.column("hits").to_pylist(), batch.column("items").to_pylist()):
                    words = words_of(text)
                    spans, ids = passages.scan(words)
                    if old_hits:
                        spans = _merged([*spans, *((h["start"], h["end"]) for h in old_hits)])
                    sizes.append(len(words))
                    hits.append([{"start": a, "end": b} for a, b in spans])
                    found.append(sorted(ids.union(old_items or ())))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), pa.array(sizes, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(found, pa.list_(pa.int64()))],
                    [*names, "n_words", "hits", "items"])

        if number:
            docs = docs.checkpoint()
        docs = docs.withColumn("text", F.col("text").cast("string")).mapInArrow(tidy(run), schema)
    return docs


def remove_items(docs: DataFrame, items: DataFrame, width: int = 10, max_coverage: float = 0.5, block_words: int = 1_000_000) -> DataFrame:
    """Cut the passages of items out of the documents' texts.

    A document of which more than ``max_coverage`` of the words lie in such passages is dropped;
    what is left of it would be scraps.  Columns stay as they are; documents without a hit are
    returned unchanged.
    """
    @F.udf("string", useArrow=True)
    def cut(text, hits):
        data, at, kept = text.encode(), 0, []
        words = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
        for hit in hits:
            kept.append(data[at:words[hit["start"]][0]])
            at = words[hit["end"] - 1][1]
        return b"".join([*kept, data[at:]]).decode()

    found = find_items(docs, items, width, block_words)
    covered = F.aggregate("hits", F.lit(0), lambda n, hit: n + hit["end"] - hit["start"])
    found = found.where(covered <= F.col("n_words") * max_coverage)
    clean, hit = found.where("size(hits) = 0"), found.where("size(hits) > 0").withColumn("text", cut("text", "hits"))
    return clean.union(hit).select(*[F.col(f"`{c}`") for c in docs.columns])
