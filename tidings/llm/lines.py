"""Removal of lines that many documents share.

Lines are known by a 128-bit hash of their key. Hashes found in two documents or more are
dealt to shards; each shard packs a minimal perfect hash, a fingerprint array, a count array
and an array of the largest document ids. Documents send one packed row of line hashes to
each shard and learn which of their lines to drop, so lines are never joined with lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.frames import with_results
from tidings.llm.perfect_hash import PerfectHash
from tidings.session import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1_000_000
#: A null doc_id counts as the smallest one.
NO_ID = -(2**63)

#: What a shard row holds beside its number and the number of probes that its repeated lines will get.
PACKED = ["level_bits", "words", "ranks", "fingerprints", "counts", "newest"]


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """16-byte hash of the line's key; None if the key has fewer than ``min_chars`` code points."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, high, low) for each distinct long line of each document."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                own = {line_hash(x, min_chars) for x in (text.as_py() or b"").split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                found += own
            keys = np.frombuffer(b"".join(found), ">i8").astype(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc_id", "high", "low"]
            )

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, "text").mapInArrow(hashes, "doc_id long, high long, low long")


def _pack_shard(rows: pa.Table) -> pa.Table:
    """One shard's repeated lines as a perfect hash and the arrays that it indexes."""
    high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    index = PerfectHash.build(high, low)
    order = np.argsort(index.find(high, low))
    packed = {
        "level_bits": index.level_bits,
        "words": index.words,
        "ranks": index.ranks,
        "fingerprints": (high ^ low)[order],
        "counts": rows["n_docs"].to_numpy()[order],
        "newest": rows["newest"].to_numpy()[order],
    }
    head = {"shard": rows["shard"][:1], "n_probes": pa.array([packed["counts"].sum()], pa.int64())}
    return pa.table(head | {k: pa.array([v.tobytes()], pa.binary()) for k, v in packed.items()})


def _probe(min_docs: int):
    """Look line hashes up in the shard arrays that stand before them in the partition."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = fingerprints = counts = newest = None
        for batch in batches:
            arrays = np.flatnonzero(batch["words"].is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([-1, *arrays], [*arrays, len(batch)], strict=True):
                if start >= 0:
                    own = {k: batch[k][start].as_py() for k in PACKED}
                    level_bits, ranks, counts, newest = (
                        np.frombuffer(own[k], np.int64) for k in ("level_bits", "ranks", "counts", "newest")
                    )
                    words, fingerprints = (np.frombuffer(own[k], np.uint64) for k in ("words", "fingerprints"))
                    index = PerfectHash(level_bits, words, ranks)
                lines = batch.slice(start + 1, end - start - 1).select(["doc_id", "high", "low"])
                if index is None or not len(lines):
                    continue
                ids, high, low = (x.to_numpy() for x in lines.columns)
                high, low = high.view(np.uint64), low.view(np.uint64)
                slot = index.find(high, low)
                shared = (slot >= 0) & (fingerprints[slot] == high ^ low)
                shared &= (counts[slot] >= min_docs) & (newest[slot] > ids)
                yield lines.filter(pa.array(shared))

    return probe


def _shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The (doc_id, high, low) that ``min_docs`` documents hold and a larger doc_id keeps."""
    spark = lines.sparkSession
    n_lines = lines.count()
    n_shards = n_lines // KEYS_PER_SHARD + 1
    per_task = max(10_000, min(KEYS_PER_SHARD, n_lines // int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shard = F.pmod("high", F.lit(n_shards))
    repeated = lines.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("newest"))
    packed = materialize(
        repeated.filter("n_docs > 1")
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_pack_shard, "shard long, n_probes long, " + ", ".join(f"{k} binary" for k in PACKED))
    )
    # A shard that holds a very common line gets as many slices as its documents need.
    packed = packed.withColumn("n_slices", (F.col("n_probes") + n_lines / n_shards) / per_task + 1)
    packed = packed.withColumn("n_slices", F.col("n_slices").cast("long"))
    # One row for each million lines of the corpus, so small enough to broadcast.
    slices = F.broadcast(packed.select("shard", "n_slices"))
    probes = lines.withColumn("shard", shard).join(slices, "shard")
    probes = probes.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "n_slices"))
    arrays = packed.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)))
    return (
        arrays.unionByName(probes, allowMissingColumns=True)
        .repartition("shard", "slice")
        .sortWithinPartitions("shard", "slice", F.col("words").isNull())
        .select("doc_id", "high", "low", *PACKED)
        .mapInArrow(_probe(min_docs), "doc_id long, high long, low long")
    )


def _without(min_chars: int):
    """A function of (text, hashes of lines to drop) that gives the text left and the number of lines dropped."""

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        left = []
        for text, drop in zip(texts, drops, strict=True):
            if drop is None or text is None:
                left.append((None, 0))
                continue
            lines, gone = text.split("\n"), set(drop)
            kept = [x for x in lines if line_hash(x.encode(), min_chars) not in gone]
            left.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(left, columns=["text", "n_dropped"])

    return without


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more from all but the largest doc_id holding them.

    ``docs`` has ``doc_id`` (an integer) and ``text``. A line's key is the line without white
    space at its ends, A-Z lower-cased; keys of fewer than ``min_chars`` code points always stay.
    Returns the columns of ``docs`` with the new ``text``, plus ``n_lines`` before dropping and
    ``n_dropped``, which replace columns of those names.

    A null text stays null and counts as one empty line. Each row is a document: rows that repeat
    a doc_id are counted apart and keep or lose a line together. A null doc_id is the smallest.
    """
    shared = _shared_lines(materialize(_line_hashes(docs, min_chars)), min_docs)
    to_bytes = F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("high", "low"))))
    drops = shared.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set(to_bytes).alias("drop"))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("of"))
    text = F.col("doc.text")
    edited = rows.join(drops, "of", "left").withColumn(
        "new", _without(min_chars)(F.when(F.col("drop").isNotNull(), text), "drop")
    )
    results = {
        "text": F.when(F.col("drop").isNull(), text).otherwise(F.col("new.text")),
        "n_lines": F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1)).cast("long"),
        "n_dropped": F.col("new.n_dropped"),
    }
    return with_results(edited, "doc", docs.columns, results)
