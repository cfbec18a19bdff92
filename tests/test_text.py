from pyspark.sql import functions as F

from tidings.functions import text as tx
from tidings.operators import contents as ct


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


def test_strip_markup_cases(spark):
    assert _one(spark, tx.strip_markup, "<p>Hi <b>there</b></p>  x") == "Hi there x"
    assert _one(spark, tx.strip_markup, "a < b and c > d") == "a d"
    assert _one(spark, tx.strip_markup, "") == ""
    assert _one(spark, tx.strip_markup, "  Keep CASE\tand &amp; ") == "Keep CASE and &amp;"
    # a non-ASCII space is kept, ASCII white space collapses
    assert _one(spark, tx.strip_markup, "a b \n c") == "a b c"


def test_strip_markup_is_idempotent(spark):
    rows = ["<div>x  <i>y</i></div>", " lead", "a<br/>b", "plain text", "<<>>"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    once = df.select(tx.strip_markup(F.col("v")).alias("v"))
    twice = once.select(tx.strip_markup(F.col("v")).alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]


def test_scrub_blanks_escapes_and_addresses(spark):
    assert _one(spark, tx.scrub, "AT&amp;T up") == "AT T up"
    assert _one(spark, tx.scrub, "https://example.org/a") == ""
    assert _one(spark, tx.scrub, "see https://x.example/a?b=1! ok") == "see  ! ok"


def test_publisher_suffix_cut(spark):
    assert _one(spark, tx.cut_publisher_suffix, "Port reopens - Daily Example") == "Port reopens "
    assert _one(spark, tx.cut_publisher_suffix, "Covid-19 wanes") == "Covid"
    assert _one(spark, tx.cut_publisher_suffix, "No suffix here") == "No suffix here"


def test_sentences_and_length_threshold(spark):
    text = "Mr. Smith went home. He said U.S. troops left! Is it 3.5? Yes it is. Dr. No. Short one. This is eleven!"
    out = _one(spark, tx.description_sentences, text)
    assert out == ["Mr. Smith went home.", "He said U.S. troops left!", "Is it 3.5? Yes it is.", "This is eleven!"]
    # ten characters is dropped, eleven kept
    assert _one(spark, tx.description_sentences, "Ten chars. Eleven char.") == ["Eleven char."]
    assert _one(spark, tx.description_sentences, "") == []


def test_sentences_read_only_first_300_characters(spark):
    long = "Alpha beta gamma. " * 40
    out = _one(spark, tx.description_sentences, long)
    # 16 whole sentences fit in 288 characters; the cut leaves "Alpha beta g" (12 > 10)
    assert out == ["Alpha beta gamma."] * 16 + ["Alpha beta g"]


def test_scrub_text_drops_rows_left_empty(spark):
    items = spark.createDataFrame(
        [
            (1, 0, 0, False, "https://a.example/x", "https://only.example/link", "Sentence number one is here. Another sentence here."),
            (1, 1, 0, False, "https://a.example/y", "AT&amp;T up", ""),
        ],
        "payload_id long, item_pos int, related_pos int, is_related boolean, url string, title string, body string",
    )
    rows = {(r.item_pos, r.text_type, r.pos): r.text for r in ct.scrub_text(items).collect()}
    assert (0, "title", 0) not in rows
    assert rows[(1, "title", 0)] == "AT T up"
    assert rows[(0, "description", 1)] == "Sentence number one is here."
    assert rows[(0, "description", 2)] == "Another sentence here."
