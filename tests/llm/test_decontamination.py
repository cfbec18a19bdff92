import random
import re

import numpy as np

from tests.llm.samples import LOWER, frame, odd_texts, sentences
from tidings.llm import decontamination
from tidings.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(1)
    for _ in range(60):
        text = np.concatenate([np.append(draw.integers(1, draw.integers(2, 6), draw.integers(1, 60)), 0) for _ in range(draw.integers(1, 20))])
        width = int(draw.integers(1, 5))
        phrases = draw.integers(1, 7, (20, width))
        found = sorted(zip(*(x.tolist() for x in FMIndex(text).search(phrases)), strict=True))
        places = range(len(text) - width + 1)
        assert found == [(i, j) for i, p in enumerate(phrases) for j in places if (text[j : j + width] == p).all()]


def _expected(rows, items, width):
    windows = {}
    for name, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + width]), set()).add(name)
    out = []
    for doc_id, text in rows:
        words, hit, names = WORD.findall((text or "").translate(LOWER)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if own := windows.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    names |= own
        out.append((doc_id, len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    return sorted(out, key=str)


def test_matches_a_plain_search(spark, monkeypatch):
    draw = random.Random(2)
    items = [(k, sentences(900 + k, draw.randrange(1, 40), 50)) for k in range(12)] + [(20, None), (21, "..."), (None, "word1 word2"), (22, "Word1, WORD2")]
    rows = odd_texts()
    for i in range(60):
        words = sentences(i, 80, 50).split(" ")
        start = draw.randrange(40)
        rows.append((100 + i, " ".join([*words[:start], draw.choice(items)[1] or "", *words[start:]])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = _expected(rows, items, 10)
    for chars in (decontamination.CHARS_PER_PASS, 300):  # one pass, then several
        monkeypatch.setattr(decontamination, "CHARS_PER_PASS", chars)
        result = decontamination.remove_passages(frame(spark, rows), benchmark).select("doc_id", "n_words", "n_hit", "items")
        assert sorted(((*r[:3], list(r[3])) for r in result.collect()), key=str) == expected


def test_cuts_the_passage_and_leaves_the_rest(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = frame(spark, [(1, f"Before, {passage.upper()}! After."), (2, passage[:-7].removesuffix(" ten"))])
    rows = {r.doc_id: r for r in decontamination.remove_passages(docs, items).collect()}
    assert rows[1].text == "Before, ! After."
    assert [tuple(s) for s in rows[1].spans] == [(8, 8 + len(passage))]
    assert rows[2].text == "one two three four five six seven eight nine" and rows[2].spans == []
