"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ["feed_catalog", "feed_payloads", "crawl_pages", "crawl_sites", "robots_rules", "signup_requests",
          "signup_confirmations", "subscriber_list", "gold_sentences", "model_outputs", "term_lexicon", "reading_pool"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    cols, got = rows_of_spark(df)
    expected = rows_of_sql(con, sql, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
