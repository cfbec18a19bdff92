"""Rejection of documents whose statistics lie far from their language and source.

Simple counts of every text become a short vector. For each language and source, the
minimum-covariance-determinant estimate takes mean and covariance from the three quarters
of the documents that lie closest together, so junk cannot widen the limits it is held to.
All steps are column expressions, joins and partial aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.frames import with_results
from tidings.operators.util import broadcast_if_small
from tidings.session import materialize

SPACE = " \t\n\x0b\x0c\r"
#: Name of each component, and the spread that counts as noise however alike the documents of a group are.
NOISE = {"word_length": 0.1, "symbols": 0.08, "repeated_words": 0.2, "repeated_lines": 0.25}
#: Share of a group that the estimate rests on, and what makes its covariance that of all normal data.
CORE = 0.75
CORE_SCALE = 1.486
#: Squared distance that one in 10,000 normal vectors of four components exceeds.
CUTOFF = 23.5
#: How many documents of a source weigh as much as what is known of its language.
LANGUAGE_WEIGHT = 50


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), F.size(words) - 2)

    def covered(found: Column) -> Column:
        in_order = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            marked = F.transform(
                pairs,
                lambda p, j: F.when((p.x == F.get(pairs, j - 1).x) | (p.x == F.get(pairs, j + 1).x), p.i),
            )
            start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            step = lambda done, i: F.struct((done.n + i + 3 - F.greatest(i, done.end)).alias("n"), (i + 3).alias("end"))
            return F.aggregate(F.array_sort(F.array_compact(marked)), start, step, lambda done: done.n)

        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_bound(in_order, repeated))

    return F.when(F.size(words) < 4, 0).otherwise(_bound(windows, covered))


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    repeats = lambda x: F.size(x) - F.size(F.array_distinct(x))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    of_lines = lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), repeats(x).cast("long").alias("n_dup_lines"))
    return F.struct(
        _bound(words, of_words).alias("words"),
        _bound(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def _vector(counts: str) -> dict[str, Column]:
    """The transformed statistics of a text with at least one word."""
    c = F.col(counts)
    share = lambda part, whole: F.sqrt(part / whole)
    return {
        "word_length": F.log(c.words.word_chars / c.words.n_words),
        "symbols": share(c.n_symbols, c.words.n_words),
        "repeated_words": share(c.words.n_repeat_words, c.words.n_words),
        "repeated_lines": share(c.lines.n_dup_lines, c.lines.n_lines),
    }


def _squared_distance(vector: dict[str, Column]) -> Column:
    """Mahalanobis distance, squared, from the ``mean_`` and Cholesky columns of the group's estimate."""
    solved: list[Column] = []
    for i, (name, value) in enumerate(vector.items()):
        rest = value - F.col(f"mean_{name}")
        for j, done in enumerate(solved):
            rest = rest - F.col(f"root_{i}_{j}") * done
        solved.append(rest / F.col(f"root_{i}_{i}"))
    return sum((x * x for x in solved), F.lit(0.0))


def _pairs() -> list[tuple[int, int]]:
    """The places of a lower triangle, row by row."""
    return [(i, j) for i in range(len(NOISE)) for j in range(i + 1)]


def _factored(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's mean, the Cholesky factor of its covariance (``cov_`` columns) and the log-determinant."""
    for i, j in _pairs():
        value = F.col(f"cov_{i}_{j}")
        for k in range(j):
            value = value - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
        groups = groups.withColumn(f"root_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"root_{j}_{j}"))
    size = sum((2 * F.log(f"root_{i}_{i}") for i in range(len(NOISE))), F.lit(0.0))
    return groups.select(*keys, *(f"mean_{x}" for x in NOISE), *(f"root_{i}_{j}" for i, j in _pairs()), size.alias("log_determinant"))


def _estimate(core: DataFrame, keys: list[str]) -> DataFrame:
    """The estimate of each group of core vectors."""
    names = list(NOISE)
    noise = lambda i, j: F.lit(NOISE[names[i]] ** 2 if i == j else 0.0)
    moments = [F.avg(x).alias(f"mean_{x}") for x in names]
    moments += [(F.covar_pop(names[i], names[j]) * CORE_SCALE + noise(i, j)).alias(f"cov_{i}_{j}") for i, j in _pairs()]
    return _factored(core.groupBy(*keys).agg(*moments), keys)


def _blended(sources: DataFrame, languages: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each source's estimate, drawn to that of its language the more, the fewer documents it has.

    The blend is the covariance of a mixture of both, so a source that differs from its language is
    given room for the difference until it has enough documents to be known by itself.
    """
    names = list(NOISE)
    own, common = F.col("count") / (F.col("count") + LANGUAGE_WEIGHT), LANGUAGE_WEIGHT / (F.col("count") + LANGUAGE_WEIGHT)
    both = sources.alias("s").join(sizes, ["lang", "source"]).join(broadcast_if_small(languages).alias("l"), "lang")
    covariance = lambda side, i, j: sum((F.col(f"{side}.root_{i}_{k}") * F.col(f"{side}.root_{j}_{k}") for k in range(j + 1)), F.lit(0.0))
    apart = [F.col(f"s.mean_{x}") - F.col(f"l.mean_{x}") for x in names]
    blended = both.select(
        "lang",
        "source",
        *((own * F.col(f"s.mean_{x}") + common * F.col(f"l.mean_{x}")).alias(f"mean_{x}") for x in names),
        *((own * covariance("s", i, j) + common * covariance("l", i, j) + own * common * apart[i] * apart[j]).alias(f"cov_{i}_{j}") for i, j in _pairs()),
    )
    return _factored(blended, ["lang", "source"])


def robust_estimates(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group of ``vectors``.

    The first core lies around the medians. Each step takes the core closest to the last
    estimate, which can only shrink the determinant, until no group's shrinks any more.
    """
    names = list(NOISE)
    middle = vectors.groupBy(*keys).agg(*(F.percentile_approx(x, 0.5).alias(f"mean_{x}") for x in names))
    for i, j in _pairs():
        middle = middle.withColumn(f"root_{i}_{j}", F.lit(NOISE[names[i]] if i == j else 0.0))
    estimate = materialize(middle.withColumn("log_determinant", F.lit(math.inf)))
    vector = {x: F.col(x) for x in names}
    while True:
        measured = vectors.join(broadcast_if_small(estimate), keys).select(*keys, *names, _squared_distance(vector).alias("distance"))
        limits = measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = measured.join(broadcast_if_small(limits), keys).filter("distance <= limit")
        new = materialize(_estimate(core, keys))
        before = estimate.select(*keys, F.col("log_determinant").alias("before"))
        shrunk = new.join(before, keys).filter("log_determinant < before - 0.001")
        if shrunk.isEmpty():
            return estimate
        estimate = new


def judge_quality(docs: DataFrame) -> DataFrame:
    """Mark the documents that fail basic rules or are outliers of their language and source.

    ``docs`` has ``text``, ``lang`` and ``source``. Returns its columns plus the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (under 50 words, or more than half of them in repeated three-word windows),
    ``distance`` (squared; null if base_failed) and ``kept``, which replace columns of those names.

    A null or empty text has no words and fails. A null language or source is a group of its
    own. Repeated rows are judged alike. A source's estimate is blended with its language's, by a weight that
    falls steadily with the number of its documents.
    """
    counted = docs.select(
        F.struct("*").alias("doc"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
        # As a generator's only row, the counts are worked out once, whatever reads or filters them.
        F.explode(F.array(text_counts(F.col("text")))).alias("counts"),
    )
    words = F.col("counts.words")
    failed = (words.n_words < 50) | (100 * words.n_repeat_words > 50 * words.n_words)
    vector = F.when(~failed, F.struct(*(v.alias(k) for k, v in _vector("counts").items())))
    vectors = materialize(counted.select("lang", "source", vector.alias("vector"))).filter("vector is not null")
    vectors = vectors.select("lang", "source", "vector.*")
    sizes = vectors.groupBy("lang", "source").count()
    estimates = materialize(_blended(robust_estimates(vectors, ["lang", "source"]), robust_estimates(vectors, ["lang"]), sizes))
    judged = counted.join(broadcast_if_small(estimates), ["lang", "source"], "left").withColumn("failed", failed)
    distance = F.when(~F.col("failed"), _squared_distance(_vector("counts")))
    results = {
        **{c: words[c] for c in ("n_words", "word_chars")},
        "n_symbols": F.col("counts.n_symbols"),
        "n_dup_lines": F.col("counts.lines.n_dup_lines"),
        "n_repeat_words": words.n_repeat_words,
        "base_failed": F.col("failed"),
        "distance": distance,
        "kept": ~F.col("failed") & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF),
    }
    return with_results(judged, "doc", docs.columns, results)
