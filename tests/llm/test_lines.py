import random
from collections import defaultdict

import numpy as np

from tests.llm.samples import LOWER, frame, odd_texts
from tidings.llm.lines import drop_shared_lines
from tidings.llm.perfect_hash import PerfectHash


def test_perfect_hash_numbers_every_key_once():
    draw = np.random.default_rng(3)
    for n in (0, 1, 2, 1000, 50_000):
        high, low = draw.integers(0, 2**64, (2, n), np.uint64)
        high[: n // 2] = 7  # keys that differ in one half only
        found = PerfectHash.build(high, low).find(high, low)
        assert sorted(found.tolist()) == list(range(n))


def _expected(rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(list)
    for at, (doc_id, text) in enumerate(rows):
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append((-1 if doc_id is None else doc_id, at))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x
            for x in lines
            if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)])[0] == (-1 if doc_id is None else doc_id)
        ]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_a_plain_count_of_lines(spark):
    draw = random.Random(5)
    pool = [f"  Line number {k} of the shared ones é" for k in range(30)] + ["short", "", "ééééééééééééééééééé", "éééééééééééééééééééé"]
    rows = odd_texts() + [
        (100 + i, "\n".join(draw.choice([x, x.upper().replace("É", "é"), x + "\t"]) for x in draw.choices(pool, k=draw.randrange(12))))
        for i in range(200)
    ]
    result = drop_shared_lines(frame(spark, rows)).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted((tuple(r) for r in result.collect()), key=str) == _expected(rows)
