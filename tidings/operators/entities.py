"""Named entities in headlines: gazetteer matching, clean-up and canonical names.

The default backend matches a gazetteer (``term_lexicon`` rows of kind ``entity``)
against titles: a term occurs where its exact text appears with no Unicode letter
or digit right before or after it; scanning left to right, the leftmost occurrence
wins, the longest one at that position, and occurrences never overlap.

Candidate spans, of no more words than the longest term, are enumerated inside each row.
Those that may be terms meet the gazetteer in a join, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import text as tx
from tidings.functions.vocab import ENTITY_ALIASES, SKIPPED_ENTITY_TYPES, STOPLISTED_NAMES
from tidings.operators.util import passes, term_sieve, with_known_terms

# Whole words, and every other character by itself.
PIECE = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]"
SPAN_TYPE = "array<struct<s:int,nl:int,e:int,term:string,label:string>>"


def gazetteer(lexicon: DataFrame) -> DataFrame:
    """One row per entity term with its alphabetically first label."""
    return (
        lexicon.where(F.col("kind") == "entity")
        .groupBy("term")
        .agg(F.min("label").alias("label"))
    )


def pieces_of(text: Column) -> Column:
    """The words of ``text`` and the single characters between them, in order."""
    return F.regexp_extract_all(text, F.lit(PIECE), 0)


def candidate_spans(text: Column, longest: Column, firsts: Column) -> Column:
    """The spans of at most ``longest`` pieces with no word right before or after, with their text as ``term``.

    Only spans whose first piece passes the sieve ``firsts`` are built. ``s`` and ``e`` count pieces.
    """

    def spans(given: Column) -> Column:
        pieces, word, n = given["pieces"], given["word"], F.size(given["pieces"])
        begins = lambda i: ((i == 0) | ~F.get(word, i - 1)) & passes(F.get(pieces, i), firsts)
        starts = F.filter(F.sequence(F.lit(0), n - 1), begins)
        ends = lambda s: F.filter(F.sequence(s + 1, F.least(n, s + given["longest"])), lambda e: (e == n) | ~F.get(word, e))
        joined = lambda s, e: F.array_join(F.slice(pieces, s + 1, e - s), "")
        span = lambda s, e: F.struct(s.alias("s"), (s - e).alias("nl"), e.alias("e"), joined(s, e).alias("term"))
        return F.flatten(F.transform(starts, lambda s: F.transform(ends(s), lambda e: span(s, e))))

    pieces = pieces_of(text)
    word = F.transform(pieces, lambda p: p.rlike(r"^[\p{L}\p{Nd}]"))
    # A one-element array binds the pieces, so that a text is cut once.
    given = F.struct(pieces.alias("pieces"), word.alias("word"), longest.alias("longest"))
    return F.when(F.length(text) > 0, F.transform(F.array(given), spans)[0])


def leftmost_longest(spans: Column) -> Column:
    """Non-overlapping spans picked left to right, longest first at each start, from spans in that order."""
    start = F.struct(F.array().cast(SPAN_TYPE).alias("picked"), F.lit(-1).alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda acc, c: F.when(
            c["s"] >= acc["end"],
            F.struct(F.concat(acc["picked"], F.array(c)).alias("picked"), c["e"].alias("end")),
        ).otherwise(acc),
        lambda acc: acc["picked"],
    )


def match_entities(texts: DataFrame, lexicon: DataFrame, only: Column | None = None) -> DataFrame:
    """Adds ``_entities``: (begin, entity_name, entity_type) of each gazetteer term in ``text``.

    ``only`` restricts the search to the texts for which it holds.
    """
    terms = gazetteer(lexicon)
    longest = terms.agg(F.coalesce(F.max(F.size(pieces_of(F.col("term")))), F.lit(1))).scalar()
    firsts = term_sieve(terms.select(F.get(pieces_of(F.col("term")), F.lit(0)).alias("term")))
    spans = candidate_spans(F.col("text"), F.col("_longest"), F.col("_firsts"))
    spans = (spans if only is None else F.when(only, spans)).alias("_candidates")
    begun = texts.withColumns({"_longest": longest, "_firsts": firsts}).select(*texts.columns, spans)
    found = with_known_terms(begun, F.col("_candidates"), terms, "_spans").drop("_candidates")
    before = lambda m: F.length(F.array_join(F.slice(pieces_of(F.col("text")), F.lit(1), m["s"]), ""))
    entities = F.transform(
        leftmost_longest(F.col("_spans")),
        lambda m: F.struct(before(m).alias("begin"), m["term"].alias("entity_name"), m["label"].alias("entity_type")),
    )
    return found.withColumn("_entities", entities).drop("_spans")


def extract_entities(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Entity occurrences in ``titles`` (any frame with ``text_id`` and ``text``).

    Adds ``begin`` (0-based code point offset), ``entity_name`` and ``entity_type``
    to the title's other columns; titles without a match give no rows.
    """
    return match_entities(titles, lexicon).select(*titles.columns, F.inline("_entities"))


def filter_entities(entities: DataFrame) -> DataFrame:
    """Trim edge punctuation, drop skipped types and stoplisted names, title-case."""
    trimmed = F.regexp_replace(F.col("entity_name"), tx.EDGE_PUNCTUATION, "")
    return (
        entities.withColumn("entity_name", trimmed)
        .where(~F.col("entity_type").isin(SKIPPED_ENTITY_TYPES))
        .where(~F.lower(F.col("entity_name")).isin(STOPLISTED_NAMES))
        .withColumn("entity_name", F.initcap(F.col("entity_name")))
        .where(F.col("entity_name") != "")
    )


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in ENTITY_ALIASES.items() for x in kv])


def canonical_name(name: Column) -> Column:
    """Drop leading articles and possessives, apply aliases, upper-case short names."""
    bare = F.regexp_replace(F.regexp_replace(name, r"^(The \s*)+", ""), r"(['’]s)+$", "")
    alias = F.try_element_at(_alias_map(), bare)
    return F.coalesce(alias, F.when(F.length(bare) <= 3, F.upper(bare)).otherwise(bare))


def canonical_entities(entities: DataFrame) -> DataFrame:
    return entities.withColumn("entity_name", canonical_name(F.col("entity_name")))


def chunk_entities(outputs: DataFrame) -> DataFrame:
    """Entity spans from per-token IOB tags of a tagging model, one row per span.

    A span starts at ``B-X``, or at ``I-X`` not preceded by a token of type X, and
    runs over the directly following ``I-X`` tokens. Computed within each output row.
    """
    tagged = outputs.where((F.col("task") == "ner") & F.col("annotations").isNotNull()).dropDuplicates(
        ["output_id"]
    )
    anns = F.col("annotations")
    n = F.size(anns)

    def tag(i: Column) -> Column:
        return F.coalesce(F.get(anns, i)["result"], F.lit("O"))

    def kind(i: Column) -> Column:
        return F.substring(tag(i), 3, 1 << 30)

    def starts(i: Column) -> Column:
        follows_same = (i > 0) & tag(i - 1).rlike("^[BI]-") & (kind(i - 1) == kind(i))
        return tag(i).startswith("B-") | (tag(i).startswith("I-") & ~follows_same)

    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    continues = F.transform(positions, lambda i: tag(i).startswith("I-") & ~starts(i))

    def span_end(i: Column) -> Column:
        nxt = F.array_position(F.slice(continues, i + 2, F.greatest(n - i - 1, F.lit(1))), False)
        return F.when((i == n - 1) | (nxt == 0), n - 1).otherwise(i + nxt - 1)

    spans = F.transform(
        F.filter(positions, starts),
        lambda i: F.struct(
            F.get(anns, i)["begin"].alias("begin"),
            F.get(anns, span_end(i))["end"].alias("end"),
            kind(i).alias("entity_type"),
        ),
    )
    return tagged.select(
        "output_id", "text_id", "text", F.posexplode(spans).alias("span_pos", "sp")
    ).select(
        "output_id",
        F.col("span_pos").cast("int").alias("span_pos"),
        "text_id",
        F.col("sp")["begin"].alias("begin"),
        F.col("sp")["end"].alias("end"),
        F.col("sp")["entity_type"].alias("entity_type"),
        F.col("text").substr(F.col("sp")["begin"] + 1, F.col("sp")["end"] - F.col("sp")["begin"] + 1).alias(
            "entity_name"
        ),
    )
