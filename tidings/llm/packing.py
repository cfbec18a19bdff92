"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt to blocks of bounded size at random, and every block is packed alone:
with thousands of documents of all lengths a block loses next to nothing against one
packing of the whole corpus, and no task ever needs more than its block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: What a sequence costs besides its tokens, in tokens, and the length at which attention costs as much as all else.
SEQUENCE_COST = 32
ATTENTION_LENGTH = 8192
BLOCK = 20_000
PIECES = "doc_id long, piece long, start long, length long"


def sequence_costs(capacity: int) -> float:
    """What a sequence costs to train on: its tokens, attention between all of them, and a fixed part."""
    return capacity + capacity**2 / ATTENTION_LENGTH + SEQUENCE_COST


def _pack_into(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """Best fit of items, longest first, into bins that open with the capacity of least cost for each token they can expect."""
    bins_with: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    some, filled, of, at = 0, [], [], []
    # Tokens of all items from each one on; a bin can only expect items that are left and fit.
    left = np.r_[np.cumsum(lengths[::-1])[::-1], 0].tolist()
    rising = [-n for n in lengths]
    for number, length in enumerate(lengths):
        fitting = some >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = bins_with[free].pop()
            if not bins_with[free]:
                some ^= 1 << free
        else:
            expected = lambda c: length + min(c - length, left[bisect_left(rising, length - c, number + 1)])
            free = min((c for c in capacities if c >= length), key=lambda c: (sequence_costs(c) / max(1, expected(c)), c))
            chosen = len(filled)
            filled.append(0)
        of.append(chosen)
        at.append(filled[chosen])
        filled[chosen] += length
        if not bins_with[free - length]:
            some |= 1 << (free - length)
        bins_with[free - length].append(chosen)
    return of, at, filled


def pack(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """Bin and place of each item, and the capacity of each bin; items come longest first and fit the largest bin.

    Every choice of capacities to open bins with is tried, for good sizes depend on each other: small bins
    take the short items that would fill up large ones. At the end every bin shrinks to the
    smallest capacity that holds its contents. The packing of least total cost stays.
    """
    capacities = sorted(capacities)
    best = None
    for n in range(len(capacities)):
        for smaller in combinations(capacities[:-1], n):
            of, at, filled = _pack_into(lengths, (*smaller, capacities[-1]))
            sizes = [capacities[bisect_left(capacities, n)] for n in filled]
            cost = sum(map(sequence_costs, sizes))
            if best is None or cost < best[0]:
                best = cost, of, at, sizes
    return best[1:]


def _pack_blocks(capacities: tuple[int, ...]):
    """Pack the rows of each block as they pass; a block is cut where it outgrows its bound."""

    def packed(rows: pa.Table, first_bin: int) -> tuple[pa.RecordBatch, int]:
        lengths = rows["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        of, at, sizes = pack(lengths[order].tolist(), capacities)
        of = np.array(of)
        out = rows.take(pa.array(order)).drop_columns(["block"])
        block = rows["block"][0].as_py()
        for name, values in (("bin", (block << 32) + first_bin + of), ("place", np.array(at)), ("capacity", np.array(sizes)[of])):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out.combine_chunks().to_batches()[0], len(sizes)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block, first_bin = None, 0
        for batch in batches:
            blocks = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                if held and (blocks[start] != block or sum(map(len, held)) >= 4 * BLOCK):
                    out, n = packed(pa.Table.from_batches(held), first_bin)
                    yield out
                    held, first_bin = [], first_bin + n if blocks[start] == block else 0
                block = blocks[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield packed(pa.Table.from_batches(held), first_bin)[0]

    return pack_blocks


def words_and_end(text: Column) -> Column:
    """A token for each word, and one that ends the document."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def pack_sequences(
    docs: DataFrame,
    tokens: Column | None = None,
    capacities: tuple[int, ...] = CAPACITIES,
) -> DataFrame:
    """Assign every document to training sequences whose lengths are among ``capacities``, at the least cost found.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokens`` is a document's
    length; it defaults to its words and an end mark, and a tokenizer's counts can take its place.
    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` and ``length`` in the document's
    tokens, and the ``bin`` that holds it, its ``place`` there and the bin's ``capacity``.

    A document longer than the largest capacity is cut into pieces of that size and a rest. A null
    or empty text is one piece of one token; a null or negative length counts as 0. Each row is
    packed, also if it repeats a doc_id; a null doc_id stays null.
    """
    largest = max(capacities)
    length = F.greatest(F.coalesce(words_and_end(F.col("text")) if tokens is None else tokens, F.lit(0)), F.lit(0))
    lengths = docs.select(F.col("doc_id").cast("long"), length.cast("long").alias("tokens"))
    last = F.greatest(F.ceil(F.col("tokens") / largest) - 1, F.lit(0))
    pieces = lengths.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        "doc_id",
        "piece",
        (F.col("piece") * largest).alias("start"),
        F.least(F.lit(largest), F.col("tokens") - F.col("piece") * largest).alias("length"),
    )
    n_blocks = docs.count() // BLOCK + 1
    return (
        pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_blocks)))
        .repartition("block")
        .sortWithinPartitions("block", "doc_id", "piece", "length")
        .mapInArrow(_pack_blocks(tuple(capacities)), f"{PIECES}, bin long, place long, capacity long")
    )
