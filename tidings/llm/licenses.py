"""Licence texts and notices in documents, whole or slightly changed.

Winnowing keeps some of a text's word triples such that any five words in a row that two
texts share leave a common one. An inverted index of the templates' triples names the
candidates, and an alignment in a band around them tells how much of the template is there.
Licences of one family differ in a word or two, so those words must agree as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.decontamination import TO_WORDS, WORD
from tidings.llm.frames import with_results
from tidings.llm.license_texts import BEFORE_VERSION, TEMPLATES, TERMS, TERMS_AFTER
from tidings.llm.shingles import shingles_of, words_of_texts

GRAM = 3
WINDOW = 3
FOUND_TYPE = "array<struct<license string, coverage double, start int, end int>>"
FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def winnow(grams: np.ndarray) -> np.ndarray:
    """The places of those hashes that are the smallest of some ``WINDOW`` hashes in a row."""
    if len(grams) < WINDOW:
        return np.arange(len(grams))
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).min(axis=1)
    around = np.pad(least, WINDOW - 1)
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(around, WINDOW).max(axis=1) == grams)


def align(template: np.ndarray, words: np.ndarray, low: int, high: int) -> list[int]:
    """Places of the words in a longest common subsequence with the template.

    Only pairs whose places differ by ``low`` to ``high`` are aligned. Of several such
    subsequences it takes one that ends early and, from there, keeps close together.
    """
    m, n = len(template), len(words)
    best = np.zeros((m + 1, n + 1), np.int32)
    for i in range(1, m + 1):
        a, b = max(1, i + low), min(n, i + high)
        if a > b:
            best[i] = best[i - 1]
            continue
        row = np.maximum(best[i - 1, a : b + 1], best[i - 1, a - 1 : b] + (words[a - 1 : b] == template[i - 1]))
        best[i, a : b + 1] = np.maximum.accumulate(row)
        best[i, b + 1 :] = best[i, b]
    i, j, places = m, int(np.argmax(best[m])), []
    while i and j and best[i, j]:
        if words[j - 1] == template[i - 1] and best[i, j] == best[i - 1, j - 1] + 1:
            i, j = i - 1, j - 1
            places.append(j)
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i -= 1
    return places[::-1]


def _hash_of(word: str) -> int:
    return int(next(words_of_texts(pa.array([word.encode()], pa.binary())))[1][0])


class Terms:
    """The terms and versions that tell licences of one family apart, read from word hashes."""

    def __init__(self):
        self.terms = {_hash_of(word): term for word, term in TERMS.items()}
        self.after = {(_hash_of(a), _hash_of(b)): term for (a, b), term in TERMS_AFTER.items()}
        self.before_version = {_hash_of(word) for word in BEFORE_VERSION}
        self.digits = {_hash_of(str(n)): str(n) for n in range(10)}

    def read(self, words: np.ndarray) -> tuple[set[str], set[str]]:
        """The terms and the versions among the words; a version ending in .0 is the same without it."""
        terms, versions, version, before = set(), set(), None, 0
        for word in [*words.tolist(), 0]:
            if version is not None and word in self.digits:
                version += self.digits[word]
            else:
                if version:
                    versions.add(version[0] + version[1:].rstrip("0"))
                version = "" if word in self.before_version else None
            terms |= {self.terms.get(word), self.after.get((before, word))} - {None}
            before = word
        return terms, versions


class LicenseIndex:
    """The templates' words, and an inverted index of their winnowed triples."""

    def __init__(self, templates: list[tuple[str, str]], coverage: float):
        self.names, self.coverage = [name for name, _ in templates], coverage
        texts = pa.array([text.encode().translate(TO_WORDS) for _, text in templates], pa.binary())
        self.words: list[np.ndarray] = []
        for _, words, ends in words_of_texts(texts):
            self.words += np.split(words, ends)[:-1]
        if min(map(len, self.words), default=GRAM + WINDOW) < GRAM + WINDOW - 1:
            raise ValueError(f"a template needs {GRAM + WINDOW - 1} words or more")
        self.terms = Terms()
        self.told_by = [self.terms.read(words) for words in self.words]
        entries = []
        for number, words in enumerate(self.words):
            grams = shingles_of(words, GRAM)
            entries += [(grams[at], number, at) for at in winnow(grams)]
        entries.sort()
        self.grams = np.array([g for g, _, _ in entries], np.uint64)
        self.entries = [(number, int(at)) for _, number, at in entries]

    def find(self, words: np.ndarray, ends: np.ndarray) -> dict[int, list[tuple[int, float, int, int]]]:
        """For texts joined in one row of word hashes: (template, coverage, first, last word) of each licence."""
        grams = shingles_of(words, GRAM)
        places = winnow(grams)
        low, high = (np.searchsorted(self.grams, grams[places], side) for side in ("left", "right"))
        starts: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at in np.flatnonzero(low < high):
            doc = int(np.searchsorted(ends, places[at], "right"))
            for number, place in self.entries[low[at] : high[at]]:
                starts[doc, number].append(int(places[at]) - place)
        found = defaultdict(list)
        for (doc, number), likely in starts.items():
            template, first, end = self.words[number], int(ends[doc - 1]) if doc else 0, int(ends[doc])
            band = 4 + len(template) // 10
            likely.sort()
            while likely:
                near = [x for x in likely if x <= likely[0] + band]
                likely = likely[len(near) :]
                a, b = max(first, near[0] - band), min(end, near[-1] + len(template) + band)
                matched = align(template, words[a:b], near[0] - band - a, near[-1] + band - a)
                if len(matched) >= self.coverage * len(template) and self._agrees(number, words[a + matched[0] : a + matched[-1] + 1]):
                    found[doc].append((number, len(matched) / len(template), a + matched[0] - first, a + matched[-1] - first))
        return {doc: self._best(own) for doc, own in found.items()}

    def _agrees(self, number: int, words: np.ndarray) -> bool:
        """Whether the words name the template's terms, no others, and its version, if need be among others."""
        (terms, versions), (own_terms, own_versions) = self.terms.read(words), self.told_by[number]
        return terms == own_terms and versions >= own_versions

    def _best(self, found: list[tuple[int, float, int, int]]) -> list[tuple[int, float, int, int]]:
        """Where finds overlap, the one that matches the most words."""
        kept = []
        for one in sorted(found, key=lambda x: (-x[1] * len(self.words[x[0]]), -x[1], x)):
            if all(one[3] < other[2] or one[2] > other[3] for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = 0.85) -> DataFrame:
    """Find licence texts of which ``coverage`` or more of the words stand in a document, in order.

    ``templates`` holds (licence, text) pairs; a text needs five words or more. Returns the columns
    of ``docs`` plus ``licenses``, which replaces a column of that name: each find's licence, its
    coverage and the characters from its first to its last matching word. A find must name the same
    version and the same terms, such as Lesser or NonCommercial, as the template. Of finds that overlap,
    the one with most words stays. A null or empty text has none; repeated rows are treated alike.
    """
    index = LicenseIndex(templates, coverage)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            plain = pa.array([(t.as_py() or b"").translate(TO_WORDS) for t in texts], pa.binary())
            for start, words, ends in words_of_texts(plain):
                for doc, finds in index.find(words, ends).items():
                    spans = [m.span() for m in WORD.finditer(texts[start + doc].as_py().decode())]
                    out[start + doc] = [
                        {"license": index.names[number], "coverage": share, "start": spans[a][0], "end": spans[b][1]}
                        for number, share, a, b in finds
                    ]
            yield pa.array(out, FOUND)

    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.withColumn("found", F.arrow_udf(find, FOUND_TYPE)(F.col("doc.text").cast("binary")))
    return with_results(rows, "doc", docs.columns, {"licenses": F.col("found")})
