"""Removal of benchmark passages from training documents.

Every batch of documents is one training shard: its words become an FM-index, in which all
phrases of the benchmark are searched at once. Documents are never shuffled or paired.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.fm_index import FMIndex
from tidings.llm.frames import with_results

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks all other bytes that are not part of a word.
TO_WORDS = bytes(b | 32 if chr(b).isalnum() and b < 128 else b if b > 127 else 32 for b in range(256))
#: Characters of benchmark text that one pass searches; larger benchmarks take more passes.
CHARS_PER_PASS = 32_000_000

HITS = "n_words long, first array<int>, last array<int>, items array<string>"
CUT_TYPE = "text string, n_hit long, spans array<struct<start int, end int>>"
CUT = pa.struct(
    [("text", pa.string()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)


class Phrases:
    """Distinct windows of ``width`` words of the items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        windows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        for owner, (_, text) in enumerate(items):
            words = text.encode().translate(TO_WORDS).split()
            if words:
                row = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
                own = np.lib.stride_tricks.sliding_window_view(row, min(width, len(row)))
                windows.setdefault(own.shape[1], []).append(own)
                owners.setdefault(own.shape[1], []).append(np.full(len(own), owner))
        #: For each length: the distinct windows, the owners of each in a row, and where each one's owners start.
        self.by_length = []
        for length in sorted(windows):
            distinct, of = np.unique(np.concatenate(windows[length]), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([of.ravel(), np.concatenate(owners[length])], axis=1), axis=0)
            starts = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
            self.by_length.append((distinct, pairs[:, 1], starts))


def _ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def _search(phrases: Phrases):
    """A function of texts that gives the word ranges that phrases cover, and the items they come from."""

    @F.arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = phrases.numbers.get
        for texts in batches:
            rows = [np.fromiter(map(number, (t.as_py() or b"").translate(TO_WORDS).split(), repeat(0)), np.int32) for t in texts]
            n_words = np.array([len(r) for r in rows], np.int64)
            doc_starts = np.cumsum(n_words + 1) - n_words - 1
            words = np.concatenate([x for r in rows for x in (r, [0])]).astype(np.int32)
            del rows
            # Only runs of benchmark words that the shortest phrase fits in can hold a match.
            starts, ends = _ranges(words > 0)
            fits = ends - starts >= min((d.shape[1] for d, _, _ in phrases.by_length), default=1)
            at = np.flatnonzero(_covered(starts[fits], ends[fits] + 1, len(words)))
            found, of_doc, of_item = [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            if len(at):
                index = FMIndex(words[at])
                for distinct, owners, first_owner in phrases.by_length:
                    which, place = index.search(distinct)
                    place = at[place]
                    found.append(np.stack([place, place + distinct.shape[1]]))
                    docs = np.searchsorted(doc_starts, place, "right") - 1
                    docs, which = np.unique(np.stack([docs, which]), axis=1)
                    times = first_owner[which + 1] - first_owner[which]
                    of_doc.append(np.repeat(docs, times))
                    of_item.append(owners[np.repeat(first_owner[which + 1] - np.cumsum(times), times) + np.arange(times.sum())])
            starts, ends = _ranges(_covered(*np.concatenate(found, axis=1), len(words)))
            docs = np.searchsorted(doc_starts, starts, "right") - 1
            offsets = np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)
            first, last = ((x - doc_starts[docs]).astype(np.int32) for x in (starts, ends - 1))
            docs, items = np.unique(np.stack([np.concatenate(of_doc), np.concatenate(of_item)]), axis=1)
            item_offsets = np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)
            names = pa.array([phrases.names[i] for i in items], pa.string())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (first, last)]
            yield pa.StructArray.from_arrays(
                [pa.array(n_words), *lists, pa.ListArray.from_arrays(item_offsets, names)],
                ["n_words", "first", "last", "items"],
            )

    return search


def _cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """The text without its hit words, their number, and the character spans that went."""
    out = []
    for text, first, last in zip(texts.to_pylist(), firsts.to_pylist(), lasts.to_pylist(), strict=True):
        if text is None:
            out.append(None)
            continue
        words = [m.span() for m in WORD.finditer(text)]
        hit = _covered(np.array(first), np.array(last) + 1, len(words))
        spans = [(words[a][0], words[b - 1][1]) for a, b in zip(*_ranges(hit), strict=True)]
        left = [text[a:b] for (_, a), (b, _) in zip([(0, 0), *spans], [*spans, (len(text), 0)], strict=True)]
        out.append({"text": "".join(left), "n_hit": int(hit.sum()), "spans": [{"start": a, "end": b} for a, b in spans]})
    return pa.array(out, CUT)


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in blocks of about ``CHARS_PER_PASS`` characters, at least one block."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").filter("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_passes = chars // CHARS_PER_PASS + 1
    for k in range(n_passes):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(n_passes)) == k).collect()]


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Cut from each document the words that lie in any ``width``-word window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are runs
    of digits, letters and other characters beyond ASCII, with A-Z lower-cased. An item with fewer
    than ``width`` words counts as one window. Returns the columns of ``docs`` with the new ``text``,
    plus ``n_words``, ``n_hit`` (both before the cut), ``items`` (ids as sorted strings) and
    ``spans`` (the character ranges cut), which replace columns of those names.

    A null text has no words and stays null. Items without text or words match nothing; an item
    without an id is searched but not listed. Rows and items that repeat are each treated alike.
    The benchmark is a stated query set: it is sent to every task, in blocks of bounded size.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    passes = []
    for items in _passes(benchmark):
        passes.append(f"pass{len(passes)}")
        rows = rows.withColumn(passes[-1], _search(Phrases(items, width))(text.cast("binary")))
    together = {k: F.flatten(F.array(*(F.col(p)[k] for p in passes))) for k in ("first", "last", "items")}
    hit = F.size(together["first"]) > 0
    cut = F.when(hit, text)
    rows = rows.withColumn("cut", F.arrow_udf(_cut, CUT_TYPE)(cut, together["first"], together["last"]))
    results = {
        "text": F.when(hit, F.col("cut.text")).otherwise(text),
        "n_words": F.col(passes[0]).n_words,
        "n_hit": F.coalesce("cut.n_hit", F.lit(0)).cast("long"),
        "items": F.array_sort(F.array_distinct(F.array_compact(together["items"]))),
        "spans": F.coalesce("cut.spans", F.array().cast("array<struct<start int, end int>>")),
    }
    return with_results(rows, "doc", docs.columns, results)
