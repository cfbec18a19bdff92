import random
import re

import pytest

from tests.llm.samples import LOWER, frame, odd_texts, sentences
from tidings.llm import near_duplicates as module
from tidings.operators.graphs import connected_components


def _roots(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(4)
    pairs = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(50)] + [(5000, 5000)]
    pairs += [(draw.randrange(2000, 2200), draw.randrange(2000, 2200)) for _ in range(120)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = _roots((a, b) for a, b in pairs if a != b)
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def _edited(draw, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def _expected(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    links = [(i, i) for i in range(len(rows))]
    for i, a in enumerate(sets):
        links += [(i, j) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    root = _roots(links)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(root[i], []).append(doc_id)
    smallest = {r: min((x for x in own if x is not None), default=None) for r, own in ids.items()}
    return sorted(((d, len(sets[i]), smallest[root[i]], smallest[root[i]] == d) for i, (d, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("block", [module.SHINGLES_PER_BLOCK, 2000])  # whole families, and families in blocks
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "SHINGLES_PER_BLOCK", block)
    draw = random.Random(6)
    common = sentences(77, 60)
    rows = odd_texts() + [(20, "a b"), (21, "A  b"), (22, "a b c"), (23, "a b c d")]
    for family in range(12):
        base = sentences(family, draw.choice([8, 20, 60, 200, 600]))
        for copy in range(draw.choice([1, 3, 12])):
            text = _edited(draw, base, draw.randrange(1 + len(base.split()) // 25))
            rows.append((100 + 50 * family + copy, text + (" " + common if family % 3 == 0 else "")))
    draw.shuffle(rows)
    result = module.near_duplicates(frame(spark, rows), width=4)
    assert sorted((tuple(r) for r in result.collect()), key=str) == _expected(rows, 4, 80)
