"""Exact search for the vectors with the largest inner products.

Vectors are cut into blocks over ranges of their ids. A block keeps its vectors as a forward
index and the least and largest value of every component. For a query, each component adds
at most its value times one of the two; their sum bounds every score in the block. A query
visits blocks from the highest bound down and stops where a bound falls below its k-th score.

Groups of queries meet ranges of blocks in tasks of bounded size; each returns its own best
rows, which are ranked once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import materialize

#: Vectors of a block, and of the groups of vectors and of queries that meet in one task.
BLOCK = 1024
GROUP = 65_536
#: Queries that are scored at once within a task.
QUERIES_AT_ONCE = 2048
#: Scaled components count as no larger than this, so that scores fit 64 bits.
LARGEST = 1 << 27
BLOCK_TYPE = "ids binary, vectors binary, size int"


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): the components times ``scale``, rounded down; rows with unknown parts are left out."""
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return known.select(F.col("vec_id").cast("long"), whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Forward indexes of up to ``BLOCK`` vectors each, in the order of their rows."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.slice(start, BLOCK)
                sizes = np.diff(rows["vector"].offsets.to_numpy())
                matrix = np.zeros((len(rows), max(1, int(sizes.max()))), np.int32)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = rows["vector"].flatten().to_numpy()
                columns = [[rows["vec_id"].to_numpy().tobytes()], [matrix.tobytes()], [len(rows)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int32()))], ["ids", "vectors", "size"])

    return vectors.mapInArrow(blocks, BLOCK_TYPE)


def _read(blocks: pa.Table, width: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of each block, from the smallest id up; matrices have ``width`` columns at least."""
    found = []
    for ids, data, size in zip(*(blocks[c].to_pylist() for c in ("ids", "vectors", "size")), strict=True):
        matrix = np.frombuffer(data, np.int32).reshape(size, -1)
        found.append((np.frombuffer(ids, np.int64), np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))))
    return sorted(found, key=lambda block: int(block[0][0]))


def _exact_type(queries: np.ndarray, highest: np.ndarray) -> type:
    """The fastest type whose sums of products are exact."""
    bound = np.abs(queries).max(initial=0).astype(float) * highest.max(initial=0) * queries.shape[1]
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def _best(ids: np.ndarray, scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Which of the scored rows are among the ``k`` best of their query; equal scores go to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    ranked = rows[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, np.int64)
    rank = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
    return order[rank < k]


def _search(ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """(row of the query, id, score) of the ``k`` best vectors of every query."""
    lowest = np.stack([m.min(axis=0) for _, m in blocks]).astype(np.int64)
    highest = np.stack([m.max(axis=0) for _, m in blocks]).astype(np.int64)
    exact = _exact_type(queries, np.maximum(np.abs(lowest), np.abs(highest)))
    queries, lowest, highest = (x.astype(exact) for x in (queries, lowest, highest))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), np.iinfo(np.int64).min)
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    for step in range(len(blocks)):
        block = order[:, step]
        going = np.flatnonzero(bounds[np.arange(len(queries)), block] >= kth)
        if not len(going):
            break
        new = [found]
        for number in np.unique(block[going]).tolist():
            rows = going[block[going] == number]
            scores = (queries[rows] @ blocks[number][1].T.astype(exact)).astype(np.int64)
            hit, at = np.nonzero((scores >= kth[rows][:, None]) & (blocks[number][0] != ids[rows][:, None]))
            new.append((rows[hit], blocks[number][0][at], scores[hit, at]))
        rows, others, scores = (np.concatenate(x) for x in zip(*new, strict=True))
        best = _best(others, scores, rows, k)
        found = rows[best], others[best], scores[best]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) >= k)
        kth[full] = found[2][np.searchsorted(found[0], full, "right") - 1]
    return found


def _search_groups(k: int):
    """A function of a group of vectors and one of queries that returns the best pairs."""

    def search(_, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [tuple(np.zeros(0, np.int64) for _ in range(3))]
        if len(vectors) and len(queries):
            width = max(m.shape[1] for table in (vectors, queries) for _, m in _read(table))
            blocks = _read(vectors, width)
            asked = _read(queries, width)
            ids, matrix = np.concatenate([x for x, _ in asked]), np.concatenate([m for _, m in asked])
            for start in range(0, len(ids), QUERIES_AT_ONCE):
                own = ids[start : start + QUERIES_AT_ONCE]
                rows, others, scores = _search(own, matrix[start : start + QUERIES_AT_ONCE], blocks, k)
                found.append((own[rows], others, scores))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return search


def _dealt(blocks: DataFrame, groups: int, name: str, others: int, other: str) -> DataFrame:
    """Blocks with the number of their group, once for each group of the other side."""
    own = F.pmod(F.xxhash64("ids"), F.lit(groups)).alias(name)
    return blocks.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner products, its own id left out.

    Both have ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers; ties go to
    the smaller ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer than
    ``k`` rows if there are no more.

    Rows take no part if their id or vector is null or the vector holds a null or non-finite value. Of rows
    that share an id, the one with the least vector counts. Missing last components are 0, and
    components beyond ``LARGEST`` count as that.
    """
    rows = materialize(scaled_vectors(vectors, scale))
    asked = materialize(scaled_vectors(queries, scale))
    n, n_asked = rows.count(), asked.count()
    query_groups = max(1, math.ceil(n_asked / GROUP))
    # Small tables are dealt to as many tasks as a shuffle has.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, math.ceil(n / GROUP), min(tasks // query_groups, math.ceil(n / BLOCK)))
    ranges = rows.repartitionByRange(groups, "vec_id").sortWithinPartitions("vec_id")
    left = _dealt(_blocks(ranges), groups, "i", query_groups, "j").groupBy("i", "j")
    right = _dealt(_blocks(asked), query_groups, "j", groups, "i").groupBy("i", "j")
    pairs = left.cogroup(right).applyInArrow(_search_groups(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
