"""Phrases whose words meet more often than chance, per language.

Every word opens one window of the longest phrase's size, padded where its piece of text
ends. Only these windows are counted: ROLLUP sums them over ever shorter beginnings, which
gives the count of every phrase, every word and every language from one table.

A phrase can be frequent only if its words and all two or three words in a row are. Earlier
passes count these in hashed buckets, and windows are padded from where a bucket stays
below the limit. Buckets never count too little, so all counts that matter stay exact. The
buckets pass to the tasks as a bitmap whose size does not depend on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import materialize

LONGEST = 5
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
#: Buckets that count up to three words in a row; the bitmap takes an eighth of this in bytes.
BUCKETS = 1 << 27
#: Bytes of text that a task splits at once.
CHUNK_BYTES = 2_000_000
#: Letters to lower case, the ends of pieces to line feeds and tabs to spaces.
TRANSLATION = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, a bounded number of bytes at a time; a longer text comes alone."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _split(values: pa.Array, separator: str) -> tuple[pa.Array, np.ndarray]:
    """The parts of all values that are not empty, and the number of the value that each is from."""
    lists = pc.split_pattern(values, separator)
    parts, of = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(parts, "")
    return parts.filter(filled), of.filter(filled).to_numpy()


def _words(chunk: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts, the row of each, and whether the next word follows it in the same piece."""
    joined = b"".join(chunk["text"].to_pylist()).translate(TRANSLATION)
    offsets = np.r_[0, np.cumsum(pc.binary_length(chunk["text"]).to_numpy(zero_copy_only=False))].astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(chunk), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    pieces, rows = _split(texts, "\n")
    words, of = _split(pieces, " ")
    return words.dictionary_encode(), rows[of], np.r_[of[1:] == of[:-1], False][: len(of)]


def _buckets(words: pa.DictionaryArray, langs: pa.DictionaryArray, rows: np.ndarray) -> list[np.ndarray]:
    """The buckets of the one, two and three words that begin at each word, in its language."""
    own, of_lang = (np.array([zlib.crc32(x.as_buffer()) for x in d.dictionary], np.uint64) for d in (words, langs))
    own, mixed = own[words.indices.to_numpy()], of_lang[langs.indices.to_numpy()[rows]]
    buckets = []
    for k in range(3):
        mixed = (mixed + np.roll(own, -k) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        buckets.append((mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))
    return buckets


def _promising(buckets: list[np.ndarray], followed: np.ndarray, bitmap: np.ndarray, counted: int) -> list[np.ndarray]:
    """Whether the one, two and three words at each word share a piece and may be frequent by the sizes ``counted``."""
    may = [(bitmap[b >> 3] >> (b & 7).astype(np.uint8) & 1).astype(bool) if k < counted else True for k, b in enumerate(buckets)]
    one = np.ones(len(followed), bool) & may[0]
    two = followed & one & np.roll(one, -1) & may[1]
    return [one, two, two & np.roll(two, -1) & may[2]]


def _frequent_buckets(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of the buckets with at least ``min_count`` words, pairs or, where those are frequent, threes of words."""
    spark = texts.sparkSession
    bitmap = np.zeros(BUCKETS // 8, np.uint8)
    for first, last in ((0, 2), (2, 3)):
        shared = spark.sparkContext.broadcast(bitmap)

        def counts(batches: Iterator[pa.RecordBatch], first=first, last=last, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in _chunks(batch):
                    words, rows, followed = _words(chunk)
                    buckets = _buckets(words, chunk["lang"].dictionary_encode(), rows)
                    promising = _promising(buckets, followed, shared.value, first)
                    found = np.concatenate([buckets[k][promising[k]] for k in range(first, last)])
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(found + 1, return_counts=True))), ["bucket", "n"])

        counted = texts.mapInArrow(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        segments = counted.filter(F.col("n") >= min_count).groupBy(F.bitmap_bucket_number("bucket").alias("segment"))
        frequent = segments.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bucket")).alias("bits"))
        bitmap = bitmap.copy()
        for segment, bits in frequent.toLocalIterator():
            bitmap[(segment - 1) * len(bits) : segment * len(bits)] |= np.frombuffer(bits, np.uint8)
    return bitmap


def _windows(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, w1 to w5, n): how often each longest window opens, per chunk of texts; rare words open an empty one."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                words, rows, followed = _words(chunk)
                langs = chunk["lang"].dictionary_encode()
                one, two, three = _promising(_buckets(words, langs, rows), followed, shared.value, 3)
                filled = [one, two, three]
                while len(filled) < LONGEST:
                    filled.append(filled[-1] & np.roll(three, 2 - len(filled)))
                codes = words.indices.to_numpy()
                columns = [langs.indices.take(pa.array(rows)), *(pa.array(np.roll(codes, -k), mask=~f) for k, f in enumerate(filled))]
                names = ["lang", *WORDS]
                counted = pa.table(columns, names).group_by(names, use_threads=False).aggregate([([], "count_all")])
                terms = [langs.dictionary, *[words.dictionary] * LONGEST]
                strings = [d.take(counted[c].combine_chunks()).cast(pa.string()) for d, c in zip(terms, names, strict=True)]
                yield from pa.table([*strings, counted["count_all"]], [*names, "n"]).to_batches()

    return texts.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def phrase_counts(docs: DataFrame, min_count: int = 100) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of 1 to 5 words that occur ``min_count`` times or more in a language.

    A row of size 0 has the number of all words of the language.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    windows = _windows(texts, _frequent_buckets(texts, min_count))
    summed = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = F.lit(LONGEST) - F.bit_count("left_out")
    # A padded window is the same as its shorter beginning.
    whole = F.size(F.array_compact(F.array(*WORDS))) == F.col("size")
    return summed.select("lang", *WORDS, "n", size.alias("size")).filter(
        whole & ((F.col("size") == 0) | (F.col("n") >= min_count))
    ).select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), "size", "n")


def _cut_scores(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with the counts and the score of its weakest cut."""
    words, known = F.split("phrase", " "), counts.select("lang", "phrase", "n")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("size") - k).alias("rest")),
    )
    rows = counts.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, n in (("first", "l"), ("rest", "r")):
        rows = rows.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    rows = rows.join(counts.filter("size = 0").select("lang", "n"), "lang")
    a, l, r, n = (F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r", "n"))
    rows = rows.select("lang", "phrase", "a", "l", "r", "n", "k", (a * n * 1000).alias("above"), (l * r).alias("below"))
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "n"))
    return rows.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def _within_longer(counts: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer phrase that holds the phrase."""
    words, size = F.split("phrase", " "), F.col("size")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
        )
    )
    rows = counts.filter("size > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "n")
    return rows.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_phrases(docs: DataFrame, min_count: int = 100, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``lang``, ``text``) that its words alone explain least.

    A-Z are lower-cased. Texts end pieces at ``.,;:!?`` and line breaks, and pieces are split into words
    at spaces and tabs. A phrase has two to five words of one piece and occurs ``min_count`` times or
    more. With ``a`` occurrences of a phrase, ``l`` and ``r`` of the two parts of a cut and ``n`` words in
    the language, a cut scores ``1000 a n / (l r)``, rounded down; the weakest cut counts, the
    first of equals. A phrase goes if a longer one that holds it has ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties in score go by ``a``,
    then by the phrase's bytes. A null language counts as ``und``, a null text as empty. Repeated
    rows count each time. Other columns are ignored, and a table without words gives no rows.
    """
    counts = materialize(phrase_counts(docs, min_count))
    scored = _cut_scores(counts).join(_within_longer(counts), ["lang", "phrase"], "left")
    free = scored.filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
