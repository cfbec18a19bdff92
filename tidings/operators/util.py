"""Small planning helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000
#: Bytes of the bitmaps that Spark builds; they leave out pieces of text that are no terms.
SIEVE_BYTES = 4096


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``row_limit`` rows.

    The check counts at most ``row_limit + 1`` rows, so it stays cheap on large
    inputs; above the limit the frame is returned as is and Spark plans a shuffle join.
    """
    n = df.limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(8 * SIEVE_BYTES))


def term_sieve(terms: DataFrame) -> Column:
    """A bitmap of the slots that the terms take, as an array of its bytes."""
    bitmap = terms.agg(F.bitmap_construct_agg(_slot(F.col("term"))).alias("bitmap"))
    byte = lambda i: F.conv(F.hex(F.substring("bitmap", i + 1, 1)), 16, 10).cast("short")
    return bitmap.select(F.transform(F.sequence(F.lit(0), F.lit(SIEVE_BYTES - 1)), byte)).scalar()


def passes(term: Column, sieve: Column) -> Column:
    """True for every term of the sieve, and rarely for other texts while its terms are far fewer than its slots."""
    slot = _slot(term)
    return F.getbit(F.get(sieve, F.floor(slot / 8).cast("int")), (slot % 8).cast("int")) == 1


def with_known_terms(texts: DataFrame, pieces: Column, terms: DataFrame, name: str) -> DataFrame:
    """Add ``name``: those ``pieces`` of each text that ``terms`` knows, in order, with what it says of them.

    ``pieces`` is an array of structs whose field ``term`` is looked up in the column ``term``. ``text_id``
    (within category and url, where there are such columns) tells texts apart.
    A sieve of fixed size first leaves out most pieces that are no terms. The others become rows that
    meet the terms in a join, so the cost of a piece does not grow with their number and Spark
    chooses the join. Texts hash-partitioned by category and url are gathered again without a
    shuffle if the terms were broadcast.
    """
    key = [c for c in ("category", "url", "text_id") if c in texts.columns]
    maybe = F.filter(pieces, lambda p: passes(p["term"], F.col("_sieve")))
    rows = texts.withColumn("_sieve", term_sieve(terms)).select(
        *key, F.struct(*texts.columns).alias("_text"), F.explode_outer(maybe).alias("_piece")
    )
    known = terms.select(F.col("term").alias("_term"), F.struct(*(c for c in terms.columns if c != "term")).alias("_known"))
    found = rows.join(known, F.col("_piece.term") == F.col("_term"), "left")
    hit = F.when(F.col("_term").isNotNull(), F.struct("_piece.*", "_known.*"))
    gathered = found.groupBy(*key).agg(F.first("_text").alias("_text"), F.array_sort(F.collect_list(hit)).alias("_found"))
    # The key comes from the grouping, which keeps the frame's partitioning known.
    own = [F.col(c) if c in key else F.col("_text")[c].alias(c) for c in texts.columns]
    return gathered.select(*own, F.col("_found").alias(name))
