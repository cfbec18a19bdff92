import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidings.llm import packing


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 100)
    draw = random.Random(1)
    lengths = [(i, draw.choice([0, 1, 7, 100, 511, 512, 513, 5000, draw.randrange(9000)])) for i in range(700)] + [(3, 40)] * 600 + [(None, None), (5, -4)]
    docs = spark.createDataFrame([(i, "", n) for i, n in lengths], "doc_id long, text string, n long")
    rows = packing.pack_sequences(docs, tokens=F.col("n")).collect()
    bins, tokens = defaultdict(list), defaultdict(int)
    for r in rows:
        bins[r.bin].append((r.place, r.length, r.capacity))
        tokens[r.doc_id] += r.length
    expected = defaultdict(int)
    for i, n in lengths:
        expected[i] += max(0, n or 0)
    assert tokens == expected
    for items in bins.values():
        end = 0
        for place, length, _ in sorted(items):
            assert place == end
            end += length
        assert {c for _, _, c in items} == {min(c for c in packing.CAPACITIES if c >= end)}
    full = sum(items[0][2] for items in bins.values())
    assert sum(expected.values()) >= 0.95 * full


def _cost(sizes):
    return sum(map(packing.sequence_costs, sizes))


def test_several_sizes_open_and_cost_no_more_than_one():
    draw = random.Random(3)
    lengths = sorted((min(4096, int(draw.lognormvariate(6, 1.2)) + 1) for _ in range(5000)), reverse=True)
    for capacities in (packing.CAPACITIES, (4096,), (512, 4096)):
        of, at, sizes = packing.pack(lengths, capacities)
        ends = defaultdict(int)
        for bin_, place, length in sorted(zip(of, at, lengths, strict=True)):
            assert place == ends[bin_]
            ends[bin_] += length
        assert all(ends[i] <= size for i, size in enumerate(sizes))
    one = packing._pack_into(lengths, (4096,))[2]
    several = packing.pack(lengths, packing.CAPACITIES)[2]
    assert _cost(several) <= _cost(min(c for c in packing.CAPACITIES if c >= n) for n in one)
    assert len(set(several)) == 4 and sum(several) < 1.1 * sum(lengths)


def _least_cost(lengths, capacities):
    """The least cost of all ways to share out the items."""
    best = [float("inf")]

    def place(left, bins):
        if not left:
            best[0] = min(best[0], _cost(min(c for c in capacities if c >= n) for n in bins))
            return
        for i in range(len(bins)):
            if bins[i] + left[0] <= capacities[-1]:
                place(left[1:], [*bins[:i], bins[i] + left[0], *bins[i + 1 :]])
        place(left[1:], [*bins, left[0]])

    place(lengths, [])
    return best[0]


def test_small_cases_against_all_packings():
    draw = random.Random(4)
    ratios = []
    for _ in range(60):
        lengths = sorted((draw.randrange(1, 4097) for _ in range(draw.randrange(1, 8))), reverse=True)
        ratios.append(_cost(packing.pack(lengths, packing.CAPACITIES)[2]) / _least_cost(lengths, packing.CAPACITIES))
    assert min(ratios) >= 1 - 1e-9 and sum(ratios) / len(ratios) < 1.03 and max(ratios) < 1.35


def test_a_single_item_and_none():
    assert packing.pack([60], (64, 100))[2] == [64]
    assert packing.pack([], (64,)) == ([], [], [])
