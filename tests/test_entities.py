import random
import re
import unicodedata

from pyspark.sql import functions as F

from tidings.operators import entities as en


# Names, titles and tags below are made up for the test.


def _names(spark, names):
    df = spark.createDataFrame(
        [("world", i, 0, n, "ORG") for i, n in enumerate(names)],
        "category string, text_id long, begin int, entity_name string, entity_type string",
    )
    out = en.canonical_entities(en.filter_entities(df)).orderBy("text_id").collect()
    return {r.text_id: r.entity_name for r in out}


def test_canonical_names_follow_the_fixture_table(spark):
    names = ["U.S.", "U.S", "US", "the U.S.", "u.k", "GE", "Supreme Court’s", "COVID-19", "the Russians",
             "NASA", "TSLA", "CNN's", "Beyoncé"]
    got = _names(spark, names)
    expected = ["United States", "United States", "United States", "United States", "United Kingdom", "GE",
                "Supreme Court", "COVID", "Russia", "Nasa", "Tsla", "CNN", "Beyonc"]
    assert [got[i] for i in range(len(names))] == expected


def test_filter_drops_types_stoplist_and_empty_names(spark):
    df = spark.createDataFrame(
        [
            ("world", 1, 0, "Monday", "PERSON"),
            ("world", 2, 0, "CNN", "ORG"),
            ("world", 3, 0, "42", "CARDINAL"),
            ("world", 4, 0, "...", "ORG"),
            ("world", 5, 0, "Today's", "ORG"),
            ("world", 6, 0, "Acme Corp", "ORG"),
        ],
        "category string, text_id long, begin int, entity_name string, entity_type string",
    )
    out = {r.text_id: r.entity_name for r in en.filter_entities(df).collect()}
    assert out == {6: "Acme Corp"}


def _brute_force(text, terms):
    """Leftmost-longest non-overlapping matches with letter/digit boundaries."""

    def word(ch):
        cat = unicodedata.category(ch)
        return cat.startswith("L") or cat == "Nd"

    out, i = [], 0
    while i < len(text):
        best = None
        for t in terms:
            if text.startswith(t, i):
                end = i + len(t)
                if (i == 0 or not word(text[i - 1])) and (end == len(text) or not word(text[end])):
                    if best is None or len(t) > len(best):
                        best = t
        if best:
            out.append((i, best))
            i += len(best)
        else:
            i += 1
    return out


def test_gazetteer_matching_equals_brute_force(spark):
    terms = {"Ann Lee": "PERSON", "Ann": "PERSON", "Lee Corp": "ORG", "U.S.": "GPE", "Zoë": "PERSON",
             "40%": "PERCENT", "New York": "GPE", "York": "GPE"}
    rng = random.Random(5)
    words = ["Ann", "Lee", "Corp", "U.S.", "Zoë", "40%", "New", "York", "and", "Annex", "xAnn", "U.S.A", "—", "'", ":"]
    titles = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 8))) for _ in range(300)]
    titles += ["Ann Lee Corp", "New York's Ann", "Zoë,Ann", "", "U.S. U.S.", "AnnLee"]
    lexicon = spark.createDataFrame([(t, "entity", l, None) for t, l in terms.items()],
                                    "term string, kind string, label string, weight double")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "text_id long, text string")
    got = {}
    for r in en.extract_entities(df, lexicon).collect():
        got.setdefault(r.text_id, []).append((r.begin, r.entity_name, r.entity_type))
    for i, t in enumerate(titles):
        expected = [(b, m, terms[m]) for b, m in _brute_force(t, terms)]
        assert sorted(got.get(i, [])) == expected, t


def test_term_with_two_types_takes_the_first(spark):
    lexicon = spark.createDataFrame(
        [("Halcyon Bank", "entity", "ORG", None), ("Halcyon Bank", "entity", "GPE", None)],
        "term string, kind string, label string, weight double",
    )
    df = spark.createDataFrame([(1, "Halcyon Bank gains")], "text_id long, text string")
    rows = en.extract_entities(df, lexicon).collect()
    assert [(r.begin, r.entity_name, r.entity_type) for r in rows] == [(0, "Halcyon Bank", "GPE")]


def test_chunk_entities_merges_iob_spans(spark):
    text = "Ann Lee met Acme Corp in Paris"
    tokens = [(0, 2, "B-PERSON"), (4, 6, "I-PERSON"), (8, 10, "O"), (12, 15, "B-ORG"), (17, 20, "I-ORG"),
              (22, 23, "O"), (25, 29, "I-GPE")]
    anns = [{"begin": b, "end": e, "result": r, "scores": None} for b, e, r in tokens]
    schema = ("output_id long, model string, task string, text_id long, text string, "
              "annotations array<struct<begin:int,end:int,result:string,scores:array<struct<label:string,score:double>>>>")
    df = spark.createDataFrame([(1, "m", "ner", 10, text, anns), (1, "m", "ner", 10, text, anns),
                                (2, "m", "ner", 11, "x", None)], schema)
    rows = en.chunk_entities(df).orderBy("span_pos").collect()
    assert [(r.span_pos, r.begin, r.end, r.entity_type, r.entity_name) for r in rows] == [
        (0, 0, 6, "PERSON", "Ann Lee"),
        (1, 12, 20, "ORG", "Acme Corp"),
        (2, 25, 29, "GPE", "Paris"),
    ]


def test_chunk_entities_dangling_inside_tag_of_other_type_starts_a_span(spark):
    anns = [{"begin": 0, "end": 0, "result": "B-ORG", "scores": None},
            {"begin": 2, "end": 2, "result": "I-PERSON", "scores": None},
            {"begin": 4, "end": 4, "result": "I-PERSON", "scores": None}]
    schema = ("output_id long, model string, task string, text_id long, text string, "
              "annotations array<struct<begin:int,end:int,result:string,scores:array<struct<label:string,score:double>>>>")
    df = spark.createDataFrame([(1, "m", "ner", 1, "a b c", anns)], schema)
    rows = en.chunk_entities(df).orderBy("span_pos").collect()
    assert [(r.begin, r.end, r.entity_type) for r in rows] == [(0, 0, "ORG"), (2, 4, "PERSON")]


def test_terms_in_long_titles_and_beyond_the_basic_plane(spark):
    lexicon = spark.createDataFrame(
        [("Ann Lee", "entity", "PERSON", None), ("Ann", "entity", "PERSON", None), ("Lee Corp", "entity", "ORG", None)],
        "term string, kind string, label string, weight double",
    )
    filler = "word " * 4000
    titles = [(1, "Ann Lee Corp"), (2, f"{filler}Lee Corp"), (3, "\U0001F600 Ann"), (4, None), (5, ""), (6, "Annex")]
    found = en.extract_entities(spark.createDataFrame(titles, "text_id long, text string"), lexicon).collect()
    assert sorted((r.text_id, r.begin, r.entity_name) for r in found) == [(1, 0, "Ann Lee"), (2, len(filler), "Lee Corp"), (3, 2, "Ann")]
