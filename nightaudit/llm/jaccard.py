"""Similarity join of documents by the Jaccard similarity of their word shingles.

Only shingles that occur in several documents can be shared, and a document can only reach the
required similarity if enough of its shingles are.  So the join first counts in how many
distinct documents each shingle occurs, with the shingle hashes packed into arrays and dealt
out by hash.  Most documents drop out there.  The rest are grouped by their rarest shared
shingles, and inside a group each document is searched for in the group's inverted index:
short lists are merged with a heap, long ones probed by binary search (DivideSkip).
"""

from __future__ import annotations

import hashlib
import heapq
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.llm.memory import tidy
from nightaudit.llm.words import WordHashes, shingle_set
from nightaudit.operators.components import connected_components

PACK = 1_500_000  # shingles packed together by a task before they are dealt out
_POSTING = np.dtype([("documents", "<u4"), ("hash", "<u8")])


def _sets(width: int):
    """Per document: the size of its shingle set and a digest that equal sets share."""
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, hashes, width)
                sizes.append(len(found))
                nodes.append(_node(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                ["doc_id", "n_shingles", "node"])
    return run


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)


def _deal(width: int, parts: int):
    """Pack shingle hashes into one row for each part and ``PACK`` shingles.

    A row lists documents (digest, set size, how many hashes follow) and six bytes of each hash.
    """
    def pack(nodes, sets):
        sizes = np.array([len(s) for s in sets], np.int32)
        hashes = np.concatenate(sets)
        part = _part_of(hashes, parts)
        order = np.argsort(part, kind="stable")
        part, hashes, owner = part[order], hashes[order], np.repeat(np.arange(len(sets)), sizes)[order]
        nodes = np.array(nodes, np.int64)
        rows = []
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for start, end in itertools.pairwise(bounds):
            firsts = np.flatnonzero(np.diff(owner[start:end], prepend=-1))
            who = owner[start:end][firsts]
            rows.append((int(part[start]), nodes[who].tobytes(), sizes[who].tobytes(),
                         np.diff(firsts, append=end - start).astype(np.int32).tobytes(),
                         hashes[start:end].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
            ["part", "nodes", "sizes", "counts", "hashes"])

    def run(batches):
        hashes, nodes, sets, held = WordHashes(), [], [], 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, hashes, width)
                if len(found):
                    nodes.append(_node(found))
                    sets.append(found)
                    held += len(found)
                if held >= PACK:
                    yield pack(nodes, sets)
                    nodes, sets, held = [], [], 0
        if held:
            yield pack(nodes, sets)
    return run


def _shared(table: pa.Table) -> pa.Table:
    """The shingles of one part that occur in several distinct sets, by document."""
    def joined(name, dtype):
        return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)

    nodes, sizes, counts = joined("nodes", np.int64), joined("sizes", np.int32), joined("counts", np.int32)
    hashes = np.zeros((int(counts.sum()), 8), np.uint8)
    hashes[:, :6] = joined("hashes", np.uint8).reshape(-1, 6)
    part = table.column("part")[0].as_py()
    hashes = hashes.view(np.uint64).ravel() | np.uint64((part & 0xFFFF) << 48)
    owner = np.repeat(np.arange(len(nodes)), counts)
    once = np.zeros(len(nodes), bool)  # equal sets count once
    once[np.unique(nodes, return_index=True)[1]] = True
    keep = once[owner]
    hashes, owner = hashes[keep], owner[keep]
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    documents = np.diff(starts, append=len(hashes))
    documents = np.repeat(documents, documents)
    several = documents > 1
    hashes, owner, documents = hashes[several], owner[several], documents[several]
    order = np.argsort(owner, kind="stable")
    postings = np.empty(len(order), _POSTING)
    postings["documents"], postings["hash"], owner = documents[order], hashes[order], owner[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(starts[1:], len(owner))[:len(starts)]
    offsets = (np.append(starts, len(owner)) * _POSTING.itemsize).astype(np.int32)
    return pa.table({"node": nodes[owner[starts]], "size": sizes[owner[starts]].astype(np.int64), "shared": ends - starts,
                     "postings": pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()),
                                                                                  pa.py_buffer(postings.tobytes())])})


def _postings(parts: list[bytes]) -> np.ndarray:
    """A document's shared shingles, those of fewest documents first."""
    return np.sort(np.frombuffer(b"".join(parts), _POSTING), order=("documents", "hash"))


def _required(size, percent: int):
    """Shingles that a set of this size must share with any set it is similar to."""
    return -(-size * percent // 100)


def _rarest(percent: int):
    """The shingles of which each document shares at least one with every similar document."""
    def run(batches):
        for batch in batches:
            hashes, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for node, size, parts in zip(*(batch.column(c).to_pylist() for c in ("node", "size", "postings"))):
                found = _postings(parts)["hash"]
                found = found[:len(found) - _required(size, percent) + 1]
                hashes.append(found)
                nodes.append(np.full(len(found), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(nodes))],
                                             ["hash", "node"])
    return run


class InvertedIndex:
    """Inverted lists of a group of documents, searched by the number of common shingles."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self.hashes, which, self.lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.owner = owner[np.argsort(which, kind="stable")]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _list(self, k: int) -> np.ndarray:
        return self.owner[self.starts[k]:self.starts[k] + self.lengths[k]]

    def similar(self, shingles: np.ndarray, size: int, first: int = 0) -> np.ndarray:
        """Documents from number ``first`` on whose similarity reaches the percentage.

        All but the ``required - 1`` longest lists are merged with a heap, which meets every
        document that can still have enough in common; the long lists are then probed for those.
        """
        at = np.minimum(np.searchsorted(self.hashes, shingles), len(self.hashes) - 1)
        lists = at[self.hashes[at] == shingles]
        required = int(_required(size, self.percent))
        if len(lists) < required:
            return lists[:0]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        short, long = lists[:len(lists) - required + 1], lists[len(lists) - required + 1:]
        merged = heapq.merge(*((own := self._list(k))[np.searchsorted(own, first):].tolist() for k in short))
        met = [(document, sum(1 for _ in run)) for document, run in itertools.groupby(merged)]
        if not met:
            return lists[:0]
        documents, common = np.array(met, np.int64).T
        for left, k in zip(range(len(long), 0, -1), long):
            if left % 16 == 0:
                able = common + left >= required
                documents, common = documents[able], common[able]
            own = self._list(k)
            common = common + (own[np.minimum(np.searchsorted(own, documents), len(own) - 1)] == documents)
        return documents[100 * common >= self.percent * (size + self.sizes[documents] - common)]


def _link(percent: int):
    """Search for each document of one block in another block, or among those after it in its own.

    Gives each document of the two blocks the number of rows that it is linked with here, and the
    smallest document that it is connected to here.
    """
    def run(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        sizes, copies, blocks = (table.column(c).to_numpy()[first] for c in ("size", "copies", "block"))
        postings = table.column("postings")
        sets = [_postings(postings[int(i)].as_py())["hash"] for i in first]
        low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
        searched = np.flatnonzero(blocks == high)
        label, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        if len(searched):
            index = InvertedIndex([sets[i] for i in searched], sizes[searched], percent)
            for query in np.flatnonzero(blocks == low):
                found = searched[index.similar(sets[query], sizes[query], query + 1 if low == high else 0)]
                links[query] += copies[found].sum()
                links[found] += copies[query]
                joined = np.unique(label[np.append(found, query)])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
        return pa.table({"node": nodes, "root": nodes[label], "links": links})
    return run


def _linked(members: DataFrame, percent: int, block_postings: int) -> DataFrame:
    """Similar documents within every group: ``node``, its ``component`` and the rows it is linked with, ``links``.

    A group of more than ``block_postings`` shingles is cut into blocks, and every two blocks meet in one task.
    """
    loads = members.groupBy("group").agg(F.ceil(F.sum("shared") / block_postings).cast("int").alias("blocks"))
    placed = members.join(loads, "group").withColumn("block", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    meetings = F.expr("transform(sequence(0, blocks - 1), other -> struct(least(block, other) as low, greatest(block, other) as high))")
    found = (placed.select("group", "block", "node", "size", "copies", "postings", F.inline(meetings))
             .groupBy("group", "low", "high").applyInArrow(_link(percent), "node long, root long, links long")).checkpoint()
    if loads.where("blocks > 1").isEmpty():
        return found.withColumnRenamed("root", "component")
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(connected_components(found.select("node", "root")), "node")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75, part_shingles: int = 2_000_000,
                      block_postings: int = 3_000_000) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % shingle similarity.

    Returns for each row ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words),
    ``component_id``, the smallest doc_id that links lead to, the document's own included, and
    ``n_links``, the number of other rows linked with it directly.  A text of fewer words is a
    single shingle.  Texts that are null or hold no word have no shingles and link with nothing.
    Rows without a doc_id get a null component, no links, and count as nobody's link.  Repeated rows
    and equal texts are linked.  Extra columns are ignored; a missing link is never due to a limit,
    as large groups are cut into blocks that are searched in full.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sets = texts.mapInArrow(tidy(_sets(width)), "doc_id long, n_shingles long, node long").checkpoint()
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(64, total // part_shingles)
    owned = sets.where("doc_id is not null and node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    packed = texts.where("doc_id is not null").select("text").mapInArrow(
        _deal(width, parts), "part int, nodes binary, sizes binary, counts binary, hashes binary")
    candidates = (packed.groupBy("part").applyInArrow(_shared, "node long, size long, shared long, postings binary")
                  .groupBy("node").agg(F.first("size").alias("size"), F.sum("shared").alias("shared"),
                                       F.collect_list("postings").alias("postings"))
                  .where(F.col("shared") * 100 >= F.col("size") * percent).checkpoint())
    rare = candidates.select("node", "size", "postings").mapInArrow(tidy(_rarest(percent)), "hash long, node long")
    first = rare.groupBy("hash").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(rare.join(first, "hash").where("node <> first").select("node", "first").distinct())
    grouped = groups.withColumnRenamed("component", "group").join(owned.select("node", "copies"), "node")
    named = _linked(candidates.join(grouped, "node"), percent, block_postings).join(owned.select("node", "least_id"), "node")
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id", "links")
    found = owned.join(named, "node", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return (sets.join(found, "node", "left")
            .select("doc_id", "n_shingles", F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id"),
                    F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links")))
