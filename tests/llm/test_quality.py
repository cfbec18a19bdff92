import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import frame, odd_texts, sentences
from tidings.llm.quality import CORE, CORE_SCALE, NOISE, judge_quality, robust_estimates


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_a_plain_version(spark):
    draw = random.Random(1)
    rows = odd_texts() + [(50 + i, " ".join(draw.choices(["a", "b", "c", "#", "d|", "\n", "e é"], k=draw.randrange(120)))) for i in range(80)]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    result = judge_quality(frame(spark, rows)).select(names)
    assert sorted((tuple(r) for r in result.collect()), key=str) == sorted(((i, *_counts(t)) for i, t in rows), key=str)


def test_junk_goes_and_clean_texts_stay_even_where_junk_abounds(spark):
    rows = [(i, sentences(i, 150, 3000)) for i in range(300)]
    junk = [(1000 + i, re.sub(r"(\w) ", r"\1$$ ", sentences(1000 + i, 150, 3000))) for i in range(90)]
    kept = {r.doc_id for r in judge_quality(frame(spark, rows + junk)).filter("kept").collect()}
    assert kept == {i for i, _ in rows}


def test_estimate_is_that_of_the_closest_core(spark):
    draw = np.random.default_rng(2)
    points = np.r_[draw.normal(0, [1, 2, 1, 1], (400, 4)), draw.normal(30, 1, (60, 4))]
    frame = spark.createDataFrame([("g", *map(float, p)) for p in points], ["g", *NOISE])
    found = robust_estimates(frame, ["g"]).first()
    mean = np.array([found[f"mean_{x}"] for x in NOISE])
    root = np.array([[found[f"root_{i}_{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
    distance = (np.linalg.solve(root, (points - mean).T) ** 2).sum(axis=0)
    core = points[distance <= np.quantile(distance, CORE)]
    assert len(core[core[:, 0] > 15]) == 0
    expected = np.cov(core.T, bias=True) * CORE_SCALE + np.diag(np.square(list(NOISE.values())))
    assert np.allclose(mean, core.mean(axis=0), atol=0.05) and np.allclose(root @ root.T, expected, atol=0.15)


@pytest.mark.parametrize("n", [1, 10, 49, 50, 51, 300])
def test_small_sources_are_judged_like_large_ones(spark, n):
    """Whatever the size of its source, an ordinary document stays and junk goes."""
    rows = [(i, sentences(i, 150, 3000), "large") for i in range(300)] + [(1000 + i, sentences(1000 + i, 150, 3000), "own") for i in range(n)]
    rows.append((5000, re.sub(r"(\w) ", r"\1$$ ", sentences(5000, 150, 3000)), "own"))
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string")
    assert {r.doc_id for r in judge_quality(docs).filter("not kept").collect()} == {5000}


def test_distance_changes_steadily_with_the_size_of_a_source(spark):
    """One more document moves an estimate little, at 49 documents as elsewhere."""
    texts = [(i, re.sub(r"(\w) ", r"\1$ " if i % 3 else r"\1 ", sentences(i, 150, 3000), count=6), "large" if i >= 60 else "own") for i in range(300)]
    distances = []
    for n in (48, 49, 50, 51):
        docs = spark.createDataFrame([(*r, "en") for r in texts if r[2] == "large" or r[0] < n], "doc_id long, text string, source string, lang string")
        distances.append({r.doc_id: r.distance for r in judge_quality(docs).filter("doc_id < 48").collect()})
    for before, after in zip(distances, distances[1:]):
        assert all(abs(before[i] - after[i]) < 0.5 + 0.2 * before[i] for i in before)
