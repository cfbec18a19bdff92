"""The tree of conversation prefixes, with what each shared prefix saves.

Conversations are sorted by their turns and cut into ranges of bounded size, so copies of one
conversation spread over tasks. Within a range, neighbours have a longest common prefix
(LCP), and a sparse table answers range minima over these. Every distinct prefix is a
candidate that binary-searches how far left and right its members reach. Sums over a
subtree are differences of running sums, as a subtree's members are neighbours.

A prefix that crosses the edge of a range yields a part in each range. All measures add up, for
a range knows from its neighbours' edge conversations which prefixes begin or end in it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.util import broadcast_if_small
from tidings.session import materialize

#: Turns that a range of sorted conversations holds, about.
TURNS_PER_RANGE = 500_000
DIGEST_BYTES = 16
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``node`` names a prefix that crosses the edge of a range, ``above`` a parent that does.
PREFIX = ["node", "above", "part", "depth", "conv_id", "parent_conv_id", *MEASURES, "ends", "ends_sha256"]
PREFIX_TYPE = (
    "node binary, above binary, part int, depth long, conv_id long, parent_conv_id long, "
    + ", ".join(f"{m} long" for m in MEASURES) + ", ends string, ends_sha256 string"
)


def turns_in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's (role, text) by ``turn``, null first; null parts become empty.

    Turns with the same number are ordered by role, then text.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), text("role"), text("text"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _digests(turns: Column) -> Column:
    """The digests of all turns in a row; those of a prefix are a prefix of them."""
    own = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    return F.unhex(F.array_join(F.transform(turns, own), ""))


def _common(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from the start."""
    n = min(len(a), len(b)) // DIGEST_BYTES
    if a[: n * DIGEST_BYTES] == b[: n * DIGEST_BYTES]:
        return n
    x, y = (np.frombuffer(s, f"V{DIGEST_BYTES}", n) for s in (a, b))
    return int(np.argmax(x != y))


def _range_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, the turns that its first and last conversation share with the range before and after; -1 at the ends."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in filter(len, batches):
            first = first or (batch["part"][0].as_py(), batch["digests"][0].as_py())
            last = batch["digests"][len(batch) - 1].as_py()
        if first:
            types = (pa.int32(), pa.binary(), pa.binary())
            columns = [pa.array([x], t) for x, t in zip((*first, last), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "first", "last"])

    found = sorted(ordered.select("part", "digests").mapInArrow(edges, "part int, first binary, last binary").toLocalIterator())
    shared = [-1, *(_common(a["last"], b["first"]) for a, b in pairwise(found)), -1]
    return {row["part"]: (shared[i], shared[i + 1]) for i, row in enumerate(found)}


class RangeMinimum:
    """A sparse table: the minima of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The minima of ``start`` to before ``stop``; no run is empty."""
        level = np.frexp(stop - start)[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][stop[at] - (1 << k)])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, to the right (``step`` 1) or left (-1), are ``floor`` or more in a row."""
        reached = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            begin = start + reached if step > 0 else start - reached - (1 << k) + 1
            fits = np.flatnonzero((begin >= 0) & (begin + (1 << k) <= len(self.levels[0])))
            fits = fits[self.levels[k][begin[fits]] >= floor[fits]]
            reached[fits] += 1 << k
        return reached


def _sums(values: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(values, dtype=np.int64)]


def _prefixes(ids: np.ndarray, lengths: np.ndarray, chars: np.ndarray, lcp: np.ndarray, after: int) -> dict[str, np.ndarray]:
    """Every distinct prefix of a range's sorted conversations, with its measures within the range.

    ``lengths`` are numbers of turns and ``chars`` the text lengths of all turns. ``lcp`` has what each
    conversation shares with the one before, ``after`` what the last one shares with the next range.
    """
    n, offsets, running = len(ids), _sums(lengths), _sums(chars)
    # The first row starts a candidate for each of its prefixes, others for those that the row before lacks.
    known = np.r_[-1, lcp[1:]]
    row = np.repeat(np.arange(n), lengths - known)
    depth = np.arange(len(row)) - np.repeat(_sums(lengths - known)[:-1], lengths - known) + known[row] + 1
    shared, least_id = RangeMinimum(known), RangeMinimum(ids)

    def members(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first member of each candidate's prefix of that depth, and the row after its last."""
        return row - shared.reach(row, depth, -1), row + 1 + shared.reach(row + 1, depth, 1)

    def crosses(start: np.ndarray, stop: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """1 if a prefix began in the range before, else 2 if it goes on in the next one, else 0."""
        return np.where((start == 0) & (depth <= lcp[0]), 1, np.where((stop == n) & (depth <= after), 2, 0))

    def chars_up_to(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return running[offsets[row] + depth] - running[offsets[row]]

    start, stop = members(depth)
    parent = members(np.maximum(depth - 1, 0))
    # Text of all members from the prefix's last turn on, less that of the distinct prefixes, each counted where it begins.
    begun = np.maximum(lcp, 0)
    whole, added = (_sums(chars_up_to(np.arange(n), lengths) - chars_up_to(np.arange(n), x)) for x in (np.zeros(n, np.int64), begun))
    above = chars_up_to(start, np.maximum(depth - 1, 0))
    path = chars_up_to(start, lengths[start]) - np.maximum(above, np.where(start == 0, chars_up_to(start, np.minimum(begun[0], lengths[start])), 0))
    saved = whole[stop] - whole[start] - (stop - start) * above - path - (added[stop] - added[start + 1])
    # A conversation that the next one doesn't repeat or continue ends in a leaf.
    leaves = _sums(np.r_[lcp[1:], after] < lengths)
    # A child begins at each member that shares just this prefix with the row before, and at the first member.
    branches = np.sort(np.where(lengths > lcp, lcp + 1, 0) * (n + 1) + np.arange(n))
    own = (depth + 1) * (n + 1)
    children = np.searchsorted(branches, own + stop) - np.searchsorted(branches, own + start + 1)
    children += (lengths[start] > depth) & ((start > 0) | (lcp[0] <= depth))
    # Equal conversations follow each other, before those that continue them.
    runs = np.r_[np.flatnonzero(known < lengths), n]
    end = np.where(lengths[start] == depth, runs[np.searchsorted(runs, start, "right")], start)
    return {
        "start": start,
        "end": end,
        "crosses": crosses(start, stop, depth),
        "parent_crosses": np.where(depth > 0, crosses(*parent, depth - 1), 0),
        "depth": depth,
        "conv_id": least_id.least(start, stop),
        "parent_conv_id": least_id.least(*parent),
        "n_convs": stop - start,
        "n_children": children,
        "n_leaves": leaves[stop] - leaves[start],
        "saved_tokens": saved,
    }


def _names(digests: bytes, depth: int) -> list[bytes]:
    """A name for each prefix of a conversation up to ``depth`` turns, the same in every range."""
    name, names = hashlib.blake2b(digest_size=16), []
    for k in range(depth + 1):
        names.append(name.digest())
        name.update(digests[k * DIGEST_BYTES : (k + 1) * DIGEST_BYTES])
    return names


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _range_prefixes(edges: dict[int, tuple[int, int]]):
    """A function of the sorted conversations of a range that returns its prefixes."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        part, digests = rows["part"][0].as_py(), rows["digests"].to_pylist()
        before, after = edges[part]
        lcp = np.array([before, *(_common(a, b) for a, b in pairwise(digests))], np.int64)
        lengths = np.array([len(d) // DIGEST_BYTES for d in digests], np.int64)
        chars = rows["chars"].combine_chunks().flatten().to_numpy().astype(np.int64)
        ids = rows["conv_id"].to_numpy()
        found = _prefixes(ids, lengths, chars, lcp, after)
        names = {0: [], 1: _names(digests[0], before), 2: _names(digests[-1], after)}
        name = lambda side, depth: [names[s][d] if s else None for s, d in zip(found[side].tolist(), depth.tolist(), strict=True)]
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(found["start"].tolist(), found["end"].tolist(), strict=True)]
        within, nothing = found["crosses"] == 0, _sha256("")
        hashes = [(_sha256(t) if t else nothing) if w else None for t, w in zip(texts, within.tolist(), strict=True)]
        columns = [
            pa.array(name("crosses", found["depth"]), pa.binary()),
            pa.array(name("parent_crosses", found["depth"] - 1), pa.binary()),
            pa.array(np.full(len(within), part, np.int32)),
            pa.array(found["depth"]),
            pa.array(found["conv_id"]),
            pa.array(found["parent_conv_id"], mask=found["depth"] == 0),
            *(pa.array(found[m]) for m in MEASURES),
            pa.array(texts, pa.string(), mask=within),
            pa.array(hashes, pa.string()),
        ]
        yield from pa.table(columns, PREFIX).to_batches(max_chunksize=50_000)

    return prefixes


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each prefix whose parts, in the order of their ranges, follow each other."""

    def finished(row: dict, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row | {"ends": None, "ends_sha256": digest.hexdigest()}], schema)

    current = digest = schema = None
    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            if current and current["node"] == row["node"]:
                current |= {m: current[m] + row[m] for m in MEASURES} | {"conv_id": min(current["conv_id"], row["conv_id"])}
                separator = "," if current["ends"] and row["ends"] else ""
                current["ends"] = current["ends"] or row["ends"]
            else:
                if current:
                    yield finished(current, digest)
                current, digest, separator = row, hashlib.sha256(), ""
            digest.update((separator + row["ends"]).encode())
    if current:
        yield finished(current, digest)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The tree of all distinct beginnings of ``conversations`` (``conv_id`` and ``turns``, an array of role and text).

    A node at depth d stands for the first d turns of its members, from the root (d = 0), which every
    conversation is a member of, also one without turns. Returns per node ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id`` (the parent's conv_id, null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (what its subtree
    saves if every node's last text is kept once: code points times members but one) and ``ends_sha256``
    (the digest of the ids, in order and joined by commas, of members without further turns).

    Null turns count as none, null roles and texts as empty. Ids are integers and must differ; rows without one
    take no part. An empty table has no root. Other columns are ignored. A conversation's digests, 16 bytes
    a turn, must fit in a task; texts don't travel with them.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    turns = F.transform(turns, lambda t: F.struct(*(F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text"))))
    chars = F.transform("turns", lambda t: F.length(t["text"]))
    rows = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), turns.alias("turns"))
    rows = materialize(rows.select("conv_id", _digests(F.col("turns")).alias("digests"), chars.alias("chars")))
    ranges = math.ceil((rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) / TURNS_PER_RANGE) or 1
    order = ["digests", "conv_id"]
    ordered = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    ordered = materialize(ordered.withColumn("part", F.spark_partition_id()))
    found = materialize(ordered.mapInArrow(_range_prefixes(_range_edges(ordered)), PREFIX_TYPE))
    parts = found.filter("node is not null").repartition("node").sortWithinPartitions("node", "part")
    merged = materialize(parts.mapInArrow(_merged, PREFIX_TYPE))
    heads = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("head"))
    nodes = found.filter("node is null").unionByName(merged).join(broadcast_if_small(heads), "above", "left")
    parent = F.coalesce("head", "parent_conv_id").alias("parent_conv_id")
    return nodes.select("conv_id", "depth", parent, *MEASURES, "ends_sha256")
