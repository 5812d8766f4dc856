"""Subword pieces of whole texts, each with the bytes of the original text that it stands for.

Implements the byte-pair models of the SentencePiece format: a text is normalised by taking, again
and again, the longest prefix that the model's compiled character map rewrites, while recording
which original bytes each normalised character came from; neighbouring symbols are then merged in
the order of the model's scores.
"""

from __future__ import annotations

import codecs
import heapq
import re
import string
import struct
from array import array
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightaudit.llm.memory import tidy

SPACE = "\u2581"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6

codecs.register_error("piece-bytes", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class CharacterMap:
    """A compiled map from character sequences to their replacements.

    The compiled form holds the size of a double-array trie, its 32-bit units, and the
    zero-terminated replacements that the trie's values point into.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0]
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4)
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, str] | None:
        """Length and replacement of the longest mapped sequence that starts at ``at``."""
        units, found, node = self.units, None, 0
        node ^= _offset(units[0])
        for k in range(at, len(data)):
            node ^= data[k]
            unit = units[node]
            if unit & 0x800000FF != data[k]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(b"\0", start)].decode()


def _offset(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceModel:
    """Encodes and decodes with a byte-pair model that falls back to bytes."""

    remembered = 400_000  # words whose pieces are kept between texts

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2 as formats

        model = formats.ModelProto.FromString(serialized)
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != 2 or BYTE not in kinds or USER_DEFINED in kinds:
            raise ValueError("only byte-pair models with byte fallback and without user-defined pieces are supported")
        rules = model.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == NORMAL}
        self.costs = {p.piece: -p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:-1], 16): k for k, p in enumerate(model.pieces) if p.type == BYTE}
        self.surfaces = [bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
                         else model.trainer_spec.unk_surface.encode() if p.type == UNKNOWN else b"" for p in model.pieces]
        self.cut = self._cuts()
        self.known: dict[str, bytes] = {}

    def _cuts(self) -> re.Pattern:
        """Where texts are cut into parts whose pieces can be remembered.

        Merges never cross a place that lies within no piece.  In most models those are the places before a
        space mark, around line breaks, and between letters and punctuation: the characters that pieces
        join to punctuation are collected, and are none of the letters.
        """
        pieces = [piece.lstrip(SPACE) for piece in self.ids]
        if any(SPACE in piece or "\n" in piece for piece in pieces):
            return re.compile(r"(?s).+")
        joined = {c: {c} for piece in pieces for c in piece}
        for a, b in {pair for piece in pieces for pair in pairwise(piece)}:
            if joined[a] is not joined[b]:
                small, large = sorted((joined[a], joined[b]), key=len)
                large |= small
                joined.update(dict.fromkeys(small, large))
        marks = set().union(*(joined.get(c, {c}) for c in string.punctuation))
        if not marks.isdisjoint(string.ascii_letters):
            return re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        marks = re.escape("".join(sorted(marks)))
        return re.compile(f"{SPACE}*[{marks}]+|{SPACE}*[^{SPACE}\n{marks}]+|{SPACE}+|\n")

    def normalise(self, text: str) -> tuple[str, list[int] | None]:
        """The text that is cut into pieces, and where each of its characters ends in the original bytes.

        The second part is None when nothing but spaces changed, each to one space mark.
        """
        if self.characters is None and not self.squeeze:
            return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE), None
        data, at, out, ends = text.encode(), 0, [], []
        while at < len(data):
            found = self.characters.longest_prefix(data, at) if self.characters else None
            if found is None:
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                found = width, data[at:at + width].decode()
            at += found[0]
            for c in found[1]:
                if not (self.squeeze and c == " " and (not out or out[-1] == " ")):
                    out.append(c)
                    ends.append(at)
            if out and not found[1]:
                ends[-1] = at
        while self.squeeze and out and out[-1] in (" ", SPACE):
            out.pop()
            ends.pop()
        if self.prefix and out:
            out.insert(0, " ")
            ends.insert(0, 0)
        return "".join(out).replace(" ", SPACE), ends

    def _merge(self, part: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost first among equals, until none is a piece."""
        if len(part) > 60:
            return self._merge_long(part)
        symbols, cost, never = list(part), self.costs.get, float("inf")
        costs = [cost(a + b, never) for a, b in pairwise(symbols)]
        while costs and (best := min(costs)) < never:
            k = costs.index(best)
            symbols[k] += symbols.pop(k + 1)
            del costs[k]
            if k:
                costs[k - 1] = cost(symbols[k - 1] + symbols[k], never)
            if k < len(costs):
                costs[k] = cost(symbols[k] + symbols[k + 1], never)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The same with a queue, for runs without a space, whose length has no bound."""
        costs, symbols = self.costs, list(part)
        following, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue = [(costs[pair], k, pair) for k in range(len(symbols) - 1) if (pair := symbols[k] + symbols[k + 1]) in costs]
        heapq.heapify(queue)
        while queue:
            _, k, pair = heapq.heappop(queue)
            right = following[k]
            if not symbols[k] or right >= len(symbols) or symbols[k] + symbols[right] != pair:
                continue
            symbols[k], symbols[right] = pair, ""
            following[k] = after = following[right]
            if after < len(symbols):
                before[after] = k
                if (pair := symbols[k] + symbols[after]) in costs:
                    heapq.heappush(queue, (costs[pair], k, pair))
            if (left := before[k]) >= 0 and (pair := symbols[left] + symbols[k]) in costs:
                heapq.heappush(queue, (costs[pair], left, pair))
        return [s for s in symbols if s]

    def _pieces(self, part: str) -> bytes:
        """The id of each of a part's pieces and how many characters it takes, as packed pairs of numbers.

        A character without a piece gives one id for each of its bytes; the last of them takes it.
        """
        pairs = []
        for symbol in self._merge(part):
            if symbol in self.ids:
                pairs += self.ids[symbol], len(symbol)
            else:
                for b in symbol.encode():
                    pairs += self.bytes[b], 0
                pairs[-1] = 1
        packed = array("i", pairs).tobytes()
        if len(part) <= 40:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[part] = packed
        return packed

    def _pairs(self, normalised: str) -> np.ndarray:
        known = self.known
        found = b"".join([known.get(part) or self._pieces(part) for part in self.cut.findall(normalised)])
        return np.frombuffer(found, np.int32).reshape(-1, 2)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the offset in the text's UTF-8 bytes at which each piece ends.

        A piece starts where the one before it ends, so the spans cover the text without gaps.
        """
        normalised, ends = self.normalise(text)
        ids, lengths = self._pairs(normalised).T
        taken = np.cumsum(lengths)
        if ends is None:
            if text.isascii():
                return ids, np.maximum(taken - self.prefix, 0)
            code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (code >= 0x80).astype(np.int32) + (code >= 0x800) + (code >= 0x10000)
            ends = np.concatenate([np.zeros(int(self.prefix), np.int64), np.cumsum(widths)])
        return ids, np.append(0, ends)[taken]

    def decode(self, ids) -> str:
        """The text of a sequence of ids; bytes that are not valid UTF-8 turn into U+FFFD one by one."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        if (self.prefix or self.squeeze) and data[:1] == b" ":
            data = data[1:]
        return data.decode("utf-8", "piece-bytes")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.array([0, *accumulate(map(len, arrays))], np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since pieces take several times the memory of their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _share(spark: SparkSession, model: bytes) -> Broadcast:
    return spark.sparkContext.broadcast({"file": model})


def _loaded(shared: Broadcast) -> PieceModel:
    """The shared model, made once in each Python worker, so that later tasks find its words remembered."""
    held = shared.value
    if "model" not in held:
        held["model"] = PieceModel(held["file"])
    return held["model"]


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` with ``ids`` (piece ids) and ``ends`` (where each piece ends in the text's bytes).

    ``model`` is the content of a model file.  A null text counts as empty and has no pieces.
    Every row gives one row, repeated and null ids included; other columns are left out.
    """
    shared = _share(docs.sparkSession, model)

    def run(batches):
        pieces = _loaded(shared)
        for batch in _slices(batches):
            encoded = [pieces.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(_lists([e[k] for e in encoded]) for k in range(2))],
                                             ["doc_id", "ids", "ends"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        tidy(run), "doc_id long, ids array<int>, ends array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``: the text that the column ``ids`` stands for (null ids: empty)."""
    shared = _share(encoded.sparkSession, model)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema if f.name != 'decoded')}, decoded string"
    kept = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        pieces = _loaded(shared)
        for batch in _slices(batches):
            decoded = [pieces.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(decoded, pa.string())], [*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(tidy(run), schema)


def ids_text(ids: Column) -> Column:
    """Ids as decimal numbers joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
