"""Groups of documents that share most of their word shingles.

1. One hash function orders each document's shingles; its smallest values are its sketch.
   Documents with equal shingle sets count as one from here on.
2. Inverted lists hold the documents that retain a value. A value's frequency orders a
   sketch, rarest first, and only as many values are listed as a similar pair needs to
   meet. Documents that meet, directly or through others, form a family.
3. Within families, sketches of the union estimate the similarity; what may be similar is
   confirmed on full shingle sets. Each task compares two bounded blocks of a family and
   returns a spanning forest of the links, not all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.shingles import shingle_sets
from tidings.operators.graphs import connected_components
from tidings.session import materialize

#: Values retained for the inverted lists, and for the estimates within a family.
LISTED = 24
SKETCH = 128
#: Standard deviations below the expected overlap at which a similar pair may still lie.
MARGIN = 5
SHINGLES_PER_BLOCK = 500_000
#: Shingles of one block pair that are counted at once.
COLUMNS = 2048


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """Each document's number of shingles, the digest of its shingle set and its smallest values."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _digest(s), s[:LISTED].view(np.int64)) for s in shingle_sets(batch["text"], width)]
            n, digests, listed = zip(*sets, strict=True) if sets else ((), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(listed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "node", "listed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(profiles, "doc_id long, n_shingles long, node binary, listed array<long>")


def _least_overlap(percent: int):
    """How many listed values a document shares at least with any similar one."""
    share = percent / 100
    sampled = math.floor(LISTED * share - MARGIN * math.sqrt(LISTED * share * (1 - share)))
    # Small sets are listed whole, but a slightly larger partner may not be.
    whole = F.floor(F.col("n_shingles") * share) - math.ceil(LISTED / share - LISTED)
    return F.greatest(F.lit(1), F.least(F.lit(sampled), whole)).cast("int")


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of the documents that meet in inverted lists."""
    values = sets.select("node", _least_overlap(percent).alias("needed"), F.explode("listed").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    met = values.join(frequent, "value").groupBy("node").agg(
        F.first("needed").alias("needed"), F.array_sort(F.collect_list(F.struct("n", "value"))).alias("met")
    )
    entries = materialize(
        met.filter(F.size("met") >= F.col("needed")).select(
            "node", F.explode(F.slice("met", F.lit(1), F.size("met") - F.col("needed") + 1)).alias("entry")
        ).select("node", "entry.value")
    )
    heads = entries.groupBy("value").agg(F.min("node").alias("b"))
    return connected_components(entries.join(heads, "value").select(F.col("node").alias("a"), "b"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted sets."""
    n = len(sets)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    times = np.bincount(column, minlength=len(values))
    number = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        present = np.unique(row[a:b])
        held = np.zeros((len(present), COLUMNS), np.float32)
        held[np.searchsorted(present, row[a:b]), column[a:b] - start] = 1
        total[np.ix_(present, present)] += held @ held.T
    return total.astype(np.int64)


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of full sets reach the similarity."""
    sizes = np.array([len(s) for s in sets])
    common = _overlaps(sets)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _maybe_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs may reach the similarity, by the smallest values of their unions."""
    share = percent / 100
    sketches = [s[:SKETCH] for s in sets]
    reach = np.array([s[SKETCH - 1] if len(s) >= SKETCH else np.iinfo(np.uint64).max for s in sets], np.uint64)
    seen = np.stack([np.searchsorted(s, reach, "right") for s in sketches])
    common = _overlaps(sketches)
    union = seen + seen.T - common
    return common >= share * union - MARGIN * np.sqrt(share * (1 - share) * union)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the matrix connects."""
    edges, left = [], np.ones(len(linked), bool)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached] = False
        for at in reached:
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            reached += new.tolist()
            edges += [(at, int(x)) for x in new]
    return edges


def _links(percent: int):
    """A function of the shingle sets of two blocks that returns a spanning forest of the similar pairs."""

    def links(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        hopeful = np.flatnonzero(_maybe_similar(sets, percent).sum(axis=1) > 1)
        edges = _forest(_similar([sets[x] for x in hopeful], percent)) if len(hopeful) else []
        ends = [pa.array([nodes[hopeful[e[k]]] for e in edges], pa.binary()) for k in (0, 1)]
        return pa.table(ends, ["a", "b"])

    return links


def _full_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The members' whole shingle sets, from the text of one document for each."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], width)]
            own = pa.array([_digest(np.frombuffer(s, np.uint64)) for s in sets], pa.binary())
            batch = pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], columns)
            # Another document may have the same id.
            yield batch.filter(pa.array([a == b for a, b in zip(own.to_pylist(), batch["node"].to_pylist(), strict=True)]))

    columns = ["node", "root", "n_blocks", "shingles"]
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary"))
    rows = texts.join(members, texts["id"].eqNullSafe(members["doc_id"])).select("text", *columns[:3])
    return rows.mapInArrow(full_sets, "node binary, root binary, n_blocks long, shingles binary")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored. Words are runs
    without ASCII white space, A-Z lower-cased; fewer than ``width`` words make one shingle.
    Returns per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links reach) and ``kept`` (the document bears that id).

    A document without words has no shingles and is linked with nothing. Each row is a document;
    rows that repeat a doc_id may be in different groups. A null doc_id is never the smallest,
    unless its whole group has none. Full sets confirm every link; that a linked pair fails to
    meet in the inverted lists has a chance of less than one in 100,000.
    """
    profiles = materialize(_profiles(docs, width))
    sets = profiles.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("listed").alias("listed"), F.count("*").alias("copies")
    )
    sets = materialize(sets)
    families = _families(sets, percent).join(sets.select("node", "doc_id", "n_shingles"), "node")
    weights = families.groupBy("root").agg(F.sum(F.col("n_shingles") + SHINGLES_PER_BLOCK // 1000).alias("weight"))
    weights = weights.select("root", (F.floor(F.col("weight") / SHINGLES_PER_BLOCK) + 1).alias("n_blocks"))
    members = _full_sets(docs, families.join(weights, "root"), width)
    block = F.pmod(F.xxhash64("node"), "n_blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda x: (x != block) | (F.col("n_blocks") == 1))
    pairs = members.withColumn("other", F.explode(others)).groupBy(
        "root", F.least(block, "other").alias("i"), F.greatest(block, "other").alias("j")
    )
    roots = connected_components(pairs.applyInArrow(_links(percent), "a binary, b binary"))
    grouped = sets.join(roots, "node", "left").filter("root is not null or copies > 1")
    grouped = grouped.select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (
        profiles.join(grouped.select("node", "root").join(smallest, "root"), "node", "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
