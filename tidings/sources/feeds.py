"""Parsing of fetched feed payloads into items, on the executors.

Each payload body is parsed once with ``from_xml`` against a fixed schema that
covers RSS 2.0 (``channel/item``), RSS 1.0 (``item`` at the root) and Atom
(``entry``). Element names match by local name; prefixed names such as
``media:title`` are separate fields and never mistaken for ``title``. Bodies that
are not well-formed XML land in ``_corrupt_record`` and are rejected, never failing
the job. Parsing is a per-row projection, so it scales with the payload table and
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import strip_tags_and_trim, trim_space
from tidings.operators.util import broadcast_if_small
from tidings.session import materialize

RSS_ITEM = "struct<title:array<string>,link:array<string>,description:array<string>>"
ATOM_ENTRY = "struct<title:array<string>,link:array<struct<_href:string>>,content:array<string>>"
FEED_SCHEMA = (
    f"struct<channel:array<struct<item:array<{RSS_ITEM}>>>,item:array<{RSS_ITEM}>,"
    f"entry:array<{ATOM_ENTRY}>,_corrupt_record:string>"
)
ITEM_TYPE = "struct<item_pos:int,related_pos:int,is_related:boolean,url:string,title:string,body:string>"

# Feed hosts that decide how a payload is read, tested on the feed URL in this order.
ATOM_HOST = "threads.forum.example"
AGGREGATOR_HOST = "news.aggregator.example"
NO_BODY_HOST = "wire.quotes.example"

# An anchor in aggregator descriptions: its href and inner HTML.
ANCHOR = r'(?is)<a\s[^>]*?href\s*=\s*"([^"]*)"[^>]*>(.*?)</a>'
# The first <title> element anywhere in a body, with its raw content.
FIRST_TITLE = r"(?s)<title(?:\s[^>]*?)?(?:/>|>(.*?)</title>)"

PAYLOAD_COLUMNS = ["payload_id", "cycle_id", "category", "feed_url", "status", "body", "fetched_at"]


def parse_feed(body: Column) -> Column:
    """The parsed feed struct of a body.

    It is NULL when anything but comments and white space follows the root element, and
    has a ``_corrupt_record`` when the root element itself is malformed.
    """
    return F.when(_has_one_root(body), F.from_xml(body, FEED_SCHEMA, {"mode": "PERMISSIVE"}))


def _has_one_root(body: Column) -> Column:
    """Whether the tag that opens a body is also the last that closes, and no second feed begins."""
    tags = F.regexp_replace(body, r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>", "")
    opened = F.regexp_extract(tags, r"(?s)^[\s\uFEFF]*(?:<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>\s*)?<([^\s/>]+)", 1)
    closed = F.regexp_extract(tags, r"</([^\s>]+)\s*>\s*$", 1)
    feed = "(?:rss|feed|rdf:RDF)"
    begun, ended = (F.regexp_count(tags, F.lit(rf"<{slash}{feed}[\s/>]")) for slash in ("", "/"))
    return ((opened == closed) & (begun <= 1) & (ended <= 1)) | tags.rlike(r"^\s*<[^<>]*/>\s*$")


def _first(values: Column) -> Column:
    return F.get(values, 0)


def _rss_items(doc: Column) -> Column:
    none = F.array().cast(f"array<{RSS_ITEM}>")
    in_channels = F.flatten(F.transform(doc["channel"], lambda c: F.coalesce(c["item"], none)))
    return F.concat(F.coalesce(in_channels, none), F.coalesce(doc["item"], none))


def _as_items(entries: Column, url, title, body) -> Column:
    return F.transform(
        entries,
        lambda e, i: F.struct(
            i.cast("int").alias("item_pos"),
            F.lit(0).alias("related_pos"),
            F.lit(False).alias("is_related"),
            F.coalesce(url(e), F.lit("")).alias("url"),
            F.coalesce(title(e), F.lit("")).alias("title"),
            F.coalesce(body(e), F.lit("")).alias("body"),
        ),
    )


def rss_entries(doc: Column, with_body: bool = True) -> Column:
    """Items of an RSS 2.0 or 1.0 document as the common item array."""
    return _as_items(
        _rss_items(doc),
        lambda e: _first(e["link"]),
        lambda e: _first(e["title"]),
        (lambda e: _first(e["description"])) if with_body else (lambda e: F.lit("")),
    )


def atom_entries(doc: Column) -> Column:
    """Entries of an Atom document as the common item array."""
    entries = F.coalesce(doc["entry"], F.array().cast(f"array<{ATOM_ENTRY}>"))
    return _as_items(
        entries,
        lambda e: F.get(e["link"], 0)["_href"],
        lambda e: _first(e["title"]),
        lambda e: _first(e["content"]),
    )


def aggregator_entries(doc: Column) -> Column:
    """Main items with an empty body, each followed by its related stories.

    A main item's description lists anchors to related stories; every anchor but the
    last becomes a related item with the anchor's href as url and its text, tags
    removed, as title.
    """
    items = _rss_items(doc)

    def expand(e: Column, i: Column) -> Column:
        description = F.coalesce(_first(e["description"]), F.lit(""))
        hrefs = F.regexp_extract_all(description, F.lit(ANCHOR), 1)
        texts = F.regexp_extract_all(description, F.lit(ANCHOR), 2)
        n_related = F.greatest(F.size(hrefs) - 1, F.lit(0))
        related = F.transform(
            F.slice(F.arrays_zip(hrefs.alias("h"), texts.alias("t")), 1, n_related),
            lambda a, j: F.struct(
                i.cast("int").alias("item_pos"),
                (j + 1).cast("int").alias("related_pos"),
                F.lit(True).alias("is_related"),
                trim_space(a["h"]).alias("url"),
                strip_tags_and_trim(a["t"]).alias("title"),
                F.lit("").alias("body"),
            ),
        )
        main = F.struct(
            i.cast("int").alias("item_pos"),
            F.lit(0).alias("related_pos"),
            F.lit(False).alias("is_related"),
            F.coalesce(_first(e["link"]), F.lit("")).alias("url"),
            F.coalesce(_first(e["title"]), F.lit("")).alias("title"),
            F.lit("").alias("body"),
        )
        return F.concat(F.array(main), related)

    return F.flatten(F.transform(items, expand))


def routed_entries(feed_url: Column, doc: Column) -> Column:
    """Items of a parsed payload, read the way its feed URL calls for."""
    rss = rss_entries(doc)
    return (
        F.when(feed_url.contains(ATOM_HOST), atom_entries(doc))
        .when(feed_url.contains(AGGREGATOR_HOST), aggregator_entries(doc))
        .when(feed_url.contains(NO_BODY_HOST), rss_entries(doc, with_body=False))
        .when(F.size(rss) > 0, rss)
        .otherwise(atom_entries(doc))
    )


PARSED_TYPE = f"struct<well_formed:boolean,items:array<{ITEM_TYPE}>>"
SPREAD_CONF = "spark.tidings.payloadPartitions"


def _spread(payloads: DataFrame) -> DataFrame:
    """Spread payload rows over ``spark.tidings.payloadPartitions`` tasks when set.

    Payload tables landed as a few large row groups give the parse only one task per
    row group; this knob trades one shuffle of the raw rows for parallel parsing.
    Left unset, the scan's own partitioning is used (many files need no shuffle).
    """
    n = int(payloads.sparkSession.conf.get(SPREAD_CONF, "0") or 0)
    return payloads.repartition(n) if n > 0 else payloads


def parsed_payloads(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload rows with their routed item array and the reason a payload is rejected; ``keep`` names further columns.

    Reasons, first wins: ``status`` (not 200), ``malformed`` (no body or not
    well-formed XML), ``no_category``, ``empty`` (no item). Accepted rows have a NULL
    reason. The parse runs inside a one-row generator, so each body is parsed exactly
    once however many later expressions read the result. Repeated payload rows are
    not removed here; callers that need one row per payload deduplicate the much
    smaller item rows instead of the raw bodies.
    """
    has_body = F.col("body").isNotNull() & (F.col("body") != "")
    doc = F.when((F.col("status") == 200) & has_body, parse_feed(F.col("body")))
    parsed = F.transform(
        F.array(doc),
        lambda d: F.struct(
            (d.isNotNull() & d["_corrupt_record"].isNull()).alias("well_formed"),
            F.when(d.isNotNull() & d["_corrupt_record"].isNull(), routed_entries(F.col("feed_url"), d)).alias("items"),
        ),
    ).cast(f"array<{PARSED_TYPE}>")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("category").isNull(), F.lit("no_category"))
        .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("empty"))
    )
    return (
        _spread(payloads.select(*PAYLOAD_COLUMNS, *keep))
        .select(*PAYLOAD_COLUMNS, *keep, F.inline(parsed))
        .withColumn("reason", reason)
        .drop("well_formed")
    )


def items_of(parsed: DataFrame) -> DataFrame:
    """One row per item of the accepted payloads (repeated payloads not removed)."""
    accepted_items = F.when(F.col("reason").isNull(), F.col("items"))
    return parsed.select(
        "payload_id", "cycle_id", "category", "feed_url", F.inline_outer(F.coalesce(accepted_items, F.array().cast(f"array<{ITEM_TYPE}>")))
    ).where(F.col("item_pos").isNotNull()).select(
        "payload_id", "cycle_id", "category", "feed_url",
        "item_pos", "related_pos", "is_related", "url", "title", "body",
    )


def without_bodies(payloads: DataFrame, keep_title: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed payload rows without their bodies.

    With ``keep_title`` the feed's first title is extracted before the body is dropped.
    ``keep`` names further payload columns to hand on.
    """
    parsed = parsed_payloads(payloads, keep)
    if keep_title:
        parsed = parsed.withColumn("title", feed_title(F.col("body")))
    return parsed.drop("body")


def parse_once(payloads: DataFrame, keep_title: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``without_bodies``, checkpointed so the parse runs once."""
    return materialize(without_bodies(payloads, keep_title, keep))


def parse_current(payloads: DataFrame, keep_title: bool = False) -> DataFrame:
    """Parsed rows covering each category's current cycle, parsing as little as possible.

    A category's current cycle is its newest cycle with an accepted payload. Only a
    status-200 payload with a category can be accepted, so the newest such cycle is
    found from small columns alone, without reading or parsing bodies, and only
    that cycle is parsed. A category none of whose payloads there are accepted also
    gets its older cycles parsed, so the result always holds its true current cycle
    and nothing accepted from a newer one. Downstream ``current_cycles`` then picks
    the exact cycle. The oldest of the newest cycles becomes a filter on ``cycle_id``
    by which the Parquet scan can skip row groups.
    """
    fetched = payloads.where((F.col("status") == 200) & F.col("category").isNotNull())
    newest = materialize(fetched.groupBy("category").agg(F.max("cycle_id").alias("newest")))
    oldest = newest.agg(F.min("newest")).first()[0]
    per_category = broadcast_if_small(newest)
    recent = payloads.where(F.col("cycle_id") >= F.lit(oldest)).join(per_category, "category")
    parsed = parse_once(recent.where(F.col("cycle_id") == F.col("newest")), keep_title)
    settled = parsed.where(F.col("reason").isNull()).select("category").distinct()
    unsettled = materialize(newest.join(settled, "category", "left_anti"))
    if unsettled.isEmpty():
        return parsed
    older = payloads.join(broadcast_if_small(unsettled), "category").where(F.col("cycle_id") < F.col("newest"))
    return parsed.unionByName(parse_once(older, keep_title))


def ingest_feeds(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route every payload to its parser: (items, rejects).

    Items hold one row per item of each distinct accepted payload; rejects hold one
    row per distinct rejected payload with its reason.
    """
    parsed = parse_once(payloads)
    items = items_of(parsed).dropDuplicates(["payload_id", "item_pos", "related_pos"])
    rejects = (
        parsed.where(F.col("reason").isNotNull())
        .select("payload_id", "cycle_id", "category", "feed_url", "status", "reason")
        .dropDuplicates(["payload_id"])
    )
    return items, rejects


def _format_items(payloads: DataFrame, entries) -> DataFrame:
    """Items of well-formed status-200 payloads read with one parser."""
    doc = parse_feed(F.col("body"))
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & (F.col("body") != "")
    return (
        payloads.where(ok)
        .select("payload_id", "feed_url", doc.alias("_doc"))
        .where(F.col("_doc")["_corrupt_record"].isNull())
        .select("payload_id", F.inline(entries(F.col("_doc"), F.col("feed_url"))))
        .dropDuplicates(["payload_id", "item_pos", "related_pos"])
    )


def rss_items(payloads: DataFrame) -> DataFrame:
    """One row per RSS 2.0 or 1.0 item of each well-formed status-200 payload."""
    return _format_items(payloads, lambda d, u: rss_entries(d)).select(
        "payload_id", "item_pos", "url", "title", "body"
    )


def atom_items(payloads: DataFrame) -> DataFrame:
    """One row per Atom entry of each well-formed status-200 payload."""
    return _format_items(payloads, lambda d, u: atom_entries(d)).select(
        "payload_id", "item_pos", "url", "title", "body"
    )


def aggregator_items(payloads: DataFrame) -> DataFrame:
    """Main and related items of aggregator feeds."""
    agg = payloads.where(F.col("feed_url").contains(AGGREGATOR_HOST))
    return _format_items(agg, lambda d, u: aggregator_entries(d)).select(
        "payload_id", "item_pos", "related_pos", "is_related", "url", "title", "body"
    )


HEADLINE_SCHEMA = "array<struct<articles:array<variant>,_end:boolean>>"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_headlines(body: Column) -> Column:
    """The ``articles`` of a body that is one JSON object as a whole, in a struct; NULL for other bodies.

    The parser stops behind the first value. As an array with a closing mark, a body with
    anything behind its object has no second element, a third one, or no valid form.
    """
    marked = F.from_json(F.concat(F.lit("["), body, F.lit(',{"_end":true}]')), HEADLINE_SCHEMA, STRICT_JSON)
    whole = (F.size(marked) == 2) & F.get(marked, 1)["_end"]
    return F.when(whole & F.get(marked, 0).isNotNull(), F.struct(F.get(marked, 0)["articles"].alias("articles")))


def _json_string(element: Column, path: str) -> Column:
    """The text at ``path`` of a JSON value; NULL for other types or absence."""
    value = F.try_variant_get(element, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def headline_json_items(payloads: DataFrame) -> DataFrame:
    """One row per headline of headline-API JSON payloads; other bodies give none.

    Text is taken exactly as decoded from JSON; a field that is missing or not a
    string is NULL.
    """
    return (
        payloads.where((F.col("status") == 200) & F.col("body").isNotNull())
        .select("payload_id", parse_headlines(F.col("body")).alias("doc"))
        .where(F.col("doc")["articles"].isNotNull())
        .select("payload_id", F.posexplode(F.col("doc")["articles"]).alias("item_pos", "a"))
        .select(
            "payload_id",
            F.col("item_pos").cast("int"),
            _json_string(F.col("a"), "$.title").alias("title"),
            _json_string(F.col("a"), "$.url").alias("url"),
            _json_string(F.col("a"), "$.source.name").alias("source_name"),
        )
        .dropDuplicates(["payload_id", "item_pos"])
    )


RESPONSE_TYPE = "struct<works:boolean,readable:boolean>"


def response_states(payloads: DataFrame) -> DataFrame:
    """(payload_id, cycle_id, feed_url, fetched_at, works, reason) of every response.

    A response works if any format's reader finds an item in it, whatever its feed URL. Else ``reason`` is
    ``status`` (not 200), ``malformed`` (no body, or neither XML nor a JSON object) or ``empty``.
    """
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & (F.col("body") != "")
    states = F.transform(
        F.array(F.struct(F.when(ok, parse_feed(F.col("body"))).alias("xml"), F.when(ok, parse_headlines(F.col("body"))).alias("json"))),
        lambda d: F.struct(
            (
                ((d["xml"].isNotNull() & d["xml"]["_corrupt_record"].isNull()) & (F.size(F.concat(rss_entries(d["xml"]), atom_entries(d["xml"]))) > 0))
                | (F.coalesce(F.size(d["json"]["articles"]), F.lit(0)) > 0)
            ).alias("works"),
            ((d["xml"].isNotNull() & d["xml"]["_corrupt_record"].isNull()) | d["json"].isNotNull()).alias("readable"),
        ),
    ).cast(f"array<{RESPONSE_TYPE}>")
    columns = ["payload_id", "cycle_id", "feed_url", "fetched_at", "status"]
    reason = (
        F.when(F.col("works"), F.lit(None))
        .when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.col("readable"), F.lit("malformed"))
        .otherwise(F.lit("empty"))
    )
    rows = _spread(payloads.select(*columns, "body")).select(*columns, F.inline(states))
    return rows.withColumn("works", F.coalesce("works", F.lit(False))).select(*columns[:4], "works", reason.alias("reason"))


def feed_title(body: Column) -> Column:
    """Decoded, trimmed text of the first ``title`` element anywhere in a body."""
    cdata = r"(?s)(<!\[CDATA\[.*?\]\]>)"
    raw = F.regexp_extract(F.regexp_replace(body, cdata + "|<!--.*?-->", "$1"), FIRST_TITLE, 1)
    text = F.regexp_replace(raw, cdata + "|<[^>]*>", "$1")
    decoded = F.from_xml(F.concat(F.lit("<t>"), text, F.lit("</t>")), "struct<_VALUE:string>")
    return F.coalesce(decoded["_VALUE"], F.lit(""))
