"""Remove passages that repeat across a whole collection, keeping the first of each.

Texts are read as lines.  A long line is cut further at the word of smallest hash in every run of
eight, so that a passage is cut alike wherever it stands, inside a paragraph too, and never seldom.
Every three consecutive lines or parts form a window; windows are compared across all documents by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.memory import tidy
from nightaudit.llm.spans import Words, find_words, text_slices
from nightaudit.llm.words import mix, windows

WINDOW = 3
#: White space separates words.
LETTERS = np.ones(256, bool)
LETTERS[[9, 10, 11, 12, 13, 32]] = False
_NEW_LINE = 10
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD1342543DE82EF95)
_SLICE = 1 << 20
_PACK = 500_000


def _hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, from its bytes and their distance from its end."""
    sizes = words.ends - words.starts
    at = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) + np.repeat(words.starts - at, sizes)
    away = np.repeat(words.ends - 1, sizes) - place
    powers = np.full(int(sizes.max()), _STEP)
    powers[0] = 1
    return mix(np.add.reduceat(_BYTES[words.data[place]] * np.cumprod(powers)[away], at))


def _smallest(own: np.ndarray, line: np.ndarray, run: int) -> np.ndarray:
    """Whether each word has the smallest hash of some ``run`` consecutive words of its line."""
    count = len(own) - run + 1
    if count <= 0:
        return np.zeros(len(own), bool)
    least = own[:count].copy()
    for k in range(1, run):
        np.minimum(least, own[k:k + count], out=least)
    least[line[:count] != line[run - 1:]] = 0
    most = np.zeros(len(own), np.uint64)
    for k in range(run):
        np.maximum(most[k:k + count], least, out=most[k:k + count])
    return most == own


def line_starts(words: Words) -> np.ndarray:
    """Whether each word is the first of a line of its text."""
    line = np.cumsum(words.data == _NEW_LINE, dtype=np.int32)[words.starts]
    return (np.diff(line, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0)


def find_windows(words: Words, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of every window of three lines or parts of lines.

    A line is also cut before the word of smallest hash in every ``run`` words, so no part is much longer than
    that.  Only the ``run - 1`` words on either side of a word decide whether it is one.
    """
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    own, first = _hashes(words), line_starts(words)
    starts = np.flatnonzero(first | _smallest(own, np.cumsum(first), run))
    ends = np.append(starts[1:], len(own))
    place = np.arange(len(own)) - np.repeat(starts, ends - starts)
    parts = mix(np.add.reduceat(mix(own + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts))
    found, last = windows(parts, WINDOW), starts[WINDOW - 1:]
    whole = words.text[starts[:len(found)]] == words.text[last]
    return found[whole], starts[:len(found)][whole], ends[WINDOW - 1:][whole]


_COLUMNS = {"hashes": np.uint64, "ids": np.int64, "versions": np.int32, "firsts": np.int32, "ends": np.int32}


def _deal(run_words: int, parts: int):
    """Windows packed by part: their hashes, documents and places."""
    def pack(found):
        columns = [np.concatenate(c) for c in zip(*found)]
        part = ((columns[0] >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, columns = part[order], [c[order] for c in columns]
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        rows = [(int(part[a]), *(c[a:b].tobytes() for c in columns)) for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * len(columns))],
                                          ["part", *_COLUMNS])

    def run(batches):
        found, held = [], 0
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "version"))
            for row, data, offsets in text_slices(batch.column("text"), _SLICE):
                words = find_words(data, offsets, LETTERS)
                hashes, first, end = find_windows(words, run_words)
                if not len(hashes):
                    continue
                text = words.text[first]
                begin = np.searchsorted(words.text, text)
                found.append((hashes, ids[row + text], versions[row + text], (first - begin).astype(np.int32), (end - begin).astype(np.int32)))
                held += len(hashes)
                if held >= _PACK:
                    yield pack(found)
                    found, held = [], 0
        if held:
            yield pack(found)
    return run


def _later(table: pa.Table) -> pa.Table:
    """Windows of one part that occurred before, in an earlier document or earlier in their own."""
    hashes, ids, versions, firsts, ends = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in _COLUMNS.items())
    order = np.argsort(hashes, kind="stable")
    again = hashes[order][1:] == hashes[order][:-1]
    order = order[np.append(again, False) | np.append(False, again)]  # only those that repeat
    order = order[np.lexsort((firsts[order], versions[order], ids[order]))]
    _, first, group = np.unique(hashes[order], return_index=True, return_inverse=True)
    first = order[first][group]
    later = order[(ids[order] != ids[first]) | (versions[order] != versions[first]) | (firsts[order] != firsts[first])]
    later = later[np.lexsort((versions[later], ids[later]))]
    starts = np.flatnonzero((np.diff(ids[later], prepend=~ids[later][:1]) != 0) | (np.diff(versions[later], prepend=versions[later][:1]) != 0))
    offsets = pa.array(np.append(starts, len(later)).astype(np.int32))
    places = firsts[later].astype(np.int64) << 32 | ends[later]
    return pa.table({"id": ids[later][starts], "of": versions[later][starts], "places": pa.ListArray.from_arrays(offsets, pa.array(places))})


def _cut(texts: pa.Array, places: pa.Array, min_words: int, min_lines: int) -> pa.Array:
    """The texts without their covered runs of words, where those are long enough to be passages."""
    out = []
    for row, data, offsets in text_slices(texts, _SLICE):
        words, own = find_words(data, offsets, LETTERS), places.slice(row, len(offsets) - 1)
        begin = np.searchsorted(words.text, np.arange(words.count))
        counts, found = pc.list_value_length(own).to_numpy(zero_copy_only=False), own.flatten().to_numpy()
        shift = np.repeat(begin, counts)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, shift + (found >> 32), 1)
        np.add.at(cover, shift + (found & 0xFFFFFFFF), -1)
        covered = np.cumsum(cover[:-1]) > 0
        new_text, lines = np.diff(words.text, prepend=-1, append=-1) != 0, np.append(line_starts(words), True)
        before = np.append(False, covered)
        firsts = np.flatnonzero(covered & (~before[:-1] | new_text[:-1]))
        lasts = np.flatnonzero(before & (~np.append(covered, False) | new_text))
        starting = np.append(0, np.cumsum(lines))
        whole_lines = np.maximum(starting[lasts] - starting[firsts] - ~lines[lasts], 0)
        long = (lasts - firsts >= min_words) | (whole_lines >= min_lines)
        firsts, lasts = firsts[long], lasts[long]
        # A cut ends where the next word begins, or with the text.
        until = np.where(new_text[lasts], offsets[words.text[firsts] + 1], np.append(words.starts, len(data))[lasts])
        gone = np.zeros(len(data) + 1, np.int64)
        np.add.at(gone, words.starts[firsts], 1)
        np.add.at(gone, until, -1)
        kept = np.cumsum(gone[:-1]) == 0
        left = np.append(0, np.cumsum(kept))[offsets]
        out.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
            None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[kept])]))
    return pa.chunked_array(out, pa.large_binary()).combine_chunks().cast(texts.type)


def remove_repeated_lines(docs: DataFrame, min_words: int = 20, run_words: int = 8, part_windows: int = 750_000) -> DataFrame:
    """Cut later occurrences of repeated passages out of the documents' texts.

    Repeated windows of three lines that touch or overlap are merged.  A merged run is cut out if
    it has ``min_words`` words or spans three of the text's own lines; shorter ones are phrases
    that any two texts may share.  The first occurrence, by doc_id and then place, stays.

    Inside a paragraph, up to ``2 * run_words - 2`` words at the start of a passage and one more at its
    end can be cut differently and stay.  A passage of 50 words thus always has three parts and 21 words
    in common with its first occurrence, and is always found.

    Words are compared without regard to the case of A-Z or to white space.  Texts of fewer than three
    lines have no window and stay whole, as do null texts and rows without a doc_id, which count as no
    occurrence either; repeated rows are one document, and different texts under one doc_id are
    several.  All rows and columns are kept, whatever the names of the columns.
    """
    version = F.hash("text")
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"), "text")
    # Two words in ``run_words + 1`` start a part, and each part a window.
    bytes_ = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(64, bytes_ // (3 * (run_words + 1) * part_windows))
    later = (texts.mapInArrow(tidy(_deal(run_words, parts)), "part int, " + ", ".join(f"{c} binary" for c in _COLUMNS))
             .groupBy("part").applyInArrow(_later, "id long, of int, places array<long>")
             .groupBy("id", "of").agg(F.flatten(F.collect_list("places")).alias("places")))
    names = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("doc_id").cast("long").alias("own_id"), version.alias("own_version"))
    joined = row.join(later.hint("shuffle_hash"), (F.col("own_id") == F.col("id")) & (F.col("own_version") == F.col("of")), "left")

    def run(batches):
        for batch in batches:
            rows, places = batch.column("row"), batch.column("places")
            columns, hit = dict(zip(names, rows.flatten())), pc.is_valid(places)
            cut = _cut(columns["text"].filter(hit), places.filter(hit), min_words, WINDOW)
            columns["text"] = pc.replace_with_mask(columns["text"], hit, cut)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return joined.select("row", "places").mapInArrow(tidy(run), docs.schema)
