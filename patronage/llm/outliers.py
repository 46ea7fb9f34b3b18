"""Robust multivariate outliers among documents' text statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import WHITE, discard, store

# Words in a window that counts as repeated.
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
# Groups whose estimates are broadcast, at about 1 kB each; more are joined.
MOST_BROADCAST = 10_000
# Ordinary words, of so many characters, that every text is thought to start with.
PRIOR_WORDS, PRIOR_CHARS = 20, 5


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over the whole ``text``; a null text has none of anything.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words that lie in a window of five words found twice
    or more in the text, its first place included.
    """
    text = F.coalesce("text", F.lit(""))
    windows = F.when(
        F.size("_words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    # Windows in order of hash and place; equal neighbours are repeats.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.array_sort(
        F.transform(
            F.filter(
                "_placed",
                lambda w, k: (F.get("_placed", k - 1)["h"] == w["h"]).eqNullSafe(True)
                | (F.get("_placed", k + 1)["h"] == w["h"]).eqNullSafe(True),
            ),
            lambda w: w["i"],
        )
    )
    # Each repeated window covers its words up to where the next one starts.
    covered = F.aggregate(
        F.transform("_repeated", lambda at, k: F.least(F.lit(WINDOW), F.get("_repeated", k + 1) - at)),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return (
        docs.withColumn("_words", F.array_remove(F.split(text, WHITE), ""))
        .withColumn("_windows", windows)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                "_placed": F.when(some, placed),
            }
        )
        .drop("_words", "_windows")
        .withColumns({"n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "_repeated": repeated})
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("_lines", "_placed", "_repeated")
    )


def _lower(i: int, j: int) -> str:
    return f"_l{i}{j}"


def _with_cholesky(fits: DataFrame, d: int) -> DataFrame:
    """Factor each row's covariance (``_c`` columns) into a lower triangle (``_l``)."""
    for i in range(d):
        for j in range(i + 1):
            rest = F.col(f"_c{i}{j}")
            for k in range(j):
                rest = rest - F.col(_lower(i, k)) * F.col(_lower(j, k))
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(_lower(j, j))
            fits = fits.withColumn(_lower(i, j), value)
    return fits


def _with_distance(rows: DataFrame, d: int) -> DataFrame:
    """Squared Mahalanobis distance ``_d2`` by forward substitution."""
    for i in range(d):
        rest = F.col(f"_x{i}") - F.col(f"_m{i}")
        for k in range(i):
            rest = rest - F.col(_lower(i, k)) * F.col(f"_z{k}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(_lower(i, i)))
    return rows.withColumn("_d2", sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, d)), F.col("_z0") * F.col("_z0")))


def _estimates(points: DataFrame, spread: Sequence[float], share: float, steps: int) -> DataFrame:
    """Centre ``_m``, covariance ``_c`` and number of rows ``_n`` for each ``_key``.

    ``points`` holds the key and the values ``_x``, none of them null.
    """
    d = len(spread)
    x, triangle = [f"_x{i}" for i in range(d)], [(i, j) for i in range(d) for j in range(i + 1)]
    by_group = _handed_out(points.select("_key").distinct())

    def moments(near: DataFrame, *keys: str) -> DataFrame:
        found = near.groupBy(*keys).agg(
            *[F.avg(x[i]).alias(f"_m{i}") for i in range(d)],
            *[F.covar_pop(x[i], x[j]).alias(f"_c{i}{j}") for i, j in triangle],
        )
        return found.withColumns({f"_c{i}{i}": F.col(f"_c{i}{i}") + spread[i] ** 2 for i in range(d)})

    quartiles = points.groupBy("_key").agg(
        *[F.percentile_approx(x[i], [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in range(d)]
    )
    central = quartiles.select(
        "_key",
        F.lit(0).alias("_start"),
        *[F.get(f"_q{i}", F.lit(1)).alias(f"_m{i}") for i in range(d)],
        *[
            (F.pow((F.get(f"_q{i}", F.lit(2)) - F.get(f"_q{i}", F.lit(0))) / 1.349, F.lit(2)) + spread[i] ** 2 if i == j else F.lit(0.0))
            .alias(f"_c{i}{j}")
            for i, j in triangle
        ],
    )
    plain = moments(points, "_key").withColumn("_start", F.lit(1))
    fits = store(_with_cholesky(central.unionByName(plain), d))
    for _ in range(steps):
        measured = _with_distance(points.join(by_group(fits), "_key"), d).select("_key", "_start", *x, "_d2")
        cut = measured.groupBy("_key", "_start").agg(F.percentile_approx("_d2", share, 10000).alias("_cut"))
        near = measured.join(by_group(cut), ["_key", "_start"]).where("_d2 <= _cut")
        better = store(_with_cholesky(moments(near, "_key", "_start"), d))
        discard(fits)
        fits = better
    volume = sum((F.log(F.col(_lower(i, i))) for i in range(1, d)), F.log(F.col(_lower(0, 0))))
    fit_columns = [c for c in fits.columns if c not in ("_key", "_start")]
    best = store(
        fits.groupBy("_key").agg(F.min_by(F.struct(*fit_columns), F.struct(volume, F.col("_start"))).alias("_fit")).select("_key", "_fit.*")
    )
    middle = _with_distance(points.join(by_group(best), "_key"), d).groupBy("_key").agg(
        F.percentile_approx("_d2", 0.5, 10000).alias("_half"), F.count("*").alias("_n")
    )
    # Wilson and Hilferty's approximation of the chi-square median.
    scale = F.greatest("_half", F.lit(1e-12)) / (d * (1 - 2 / (9 * d)) ** 3)
    return best.join(middle, "_key").select(
        "_key", "_n", *[f"_m{i}" for i in range(d)], *[(F.col(f"_c{i}{j}") * scale).alias(f"_c{i}{j}") for i, j in triangle]
    )


def _handed_out(groups: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Send tables with a row for each group to every task, unless there are very many."""
    return F.broadcast if groups.count() <= MOST_BROADCAST else lambda table: table


def robust_distances(
    rows: DataFrame,
    groups: Sequence[str],
    values: Sequence[Column],
    spread: Sequence[float],
    share: float = 0.75,
    steps: int = 4,
    prior: float = 20.0,
) -> DataFrame:
    """Add ``distance``: each row's squared Mahalanobis distance in its group.

    ``groups`` are columns from wide to narrow; each one divides the groups of those
    before it.  Centre and covariance of a group are minimum-covariance-determinant
    estimates.  From two fixed starts (medians with quartile ranges, and plain
    moments) each step keeps the ``share`` of rows that lie nearest and takes
    their moments; the start that ends with the smaller determinant counts.
    ``spread`` is the least standard deviation of each value, which keeps the
    covariance regular where most rows agree.  Covariances are scaled so that
    the median distance is that of a chi-square variable.

    An estimate from n rows is mixed with that of the next wider group, and the
    widest with that of all rows.  Its own weight is n^2 / (n^2 + ``prior``^2):
    a few rows lean on the wider group, whose scatter between groups fades
    before it can hide what is odd in a larger one.

    Rows with a null value get a null distance.  Cut-offs come from quantile
    sketches and moments from partial sums, so a group of any size spreads over
    all tasks.
    """
    d = len(values)
    x = [f"_x{i}" for i in range(d)]
    fit_columns = [*[f"_m{i}" for i in range(d)], *[f"_c{i}{j}" for i in range(d) for j in range(i + 1)]]
    # JSON leaves nulls out, so every group has a key of its own that joins.
    keys = {f"_k{k}": F.to_json(F.struct(*groups[:k])) if k else F.lit("") for k in range(len(groups) + 1)}
    points = store(rows.withColumns({**keys, **dict(zip(x, values))}))
    complete = points.select(*keys, *x).na.drop()
    fits, wider = None, ""
    for key in keys:
        own = _estimates(complete.select(F.col(key).alias("_key"), *x), spread, share, steps).withColumnRenamed("_key", key)
        if fits is not None:
            weight = F.col("_n") ** 2 / (F.col("_n") ** 2 + prior**2)
            around = complete.select(key, wider).distinct().join(by_group(fits), wider).select(
                key, *[F.col(c).alias(f"_w{c}") for c in fit_columns]
            )
            own = own.join(around, key).select(
                key, *[(weight * F.col(c) + (1 - weight) * F.col(f"_w{c}")).alias(c) for c in fit_columns]
            )
        fits, wider = store(own.select(key, *fit_columns)), key
        by_group = _handed_out(fits)
    return _with_distance(points.join(by_group(_with_cholesky(fits, d)), wider, "left"), d).select(
        *rows.columns, F.col("_d2").alias("distance")
    )


def judge_documents(docs: DataFrame, limit: float = 100.0) -> DataFrame:
    """Reject documents whose text statistics are far from those of their language and source.

    Adds the statistics of ``with_text_statistics``, ``base_failed`` (fewer
    than 10 words, or over a fifth of them in repeated windows), ``distance``
    and ``kept``.  Robust estimates come from the documents that pass the base
    rule; of these, a distance above ``limit`` rejects.  Sources with few documents
    are judged more by their language.  Null languages and sources form groups of
    their own.  All rows and columns stay; input
    columns with the added names are replaced.
    """
    # Averages of short texts vary most; PRIOR_WORDS ordinary words are added to each.
    weight = F.col("n_words") + PRIOR_WORDS
    per_word = lambda column: F.asin(F.sqrt(F.least(F.col(column) / weight, F.lit(1.0))))
    described = store(
        with_text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
        .withColumn(
            "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
        )
    )
    passed = ~F.col("base_failed")
    values = [
        F.log1p("n_words"),
        F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_CHARS) / weight),
        per_word("n_symbols"),
        per_word("n_dup_lines"),
        per_word("n_repeat_words"),
    ]
    measured = robust_distances(
        described,
        ("lang", "source"),
        [F.when(passed, value) for value in values],
        spread=(0.5, 0.05, 0.1, 0.1, 0.1),
    )
    return measured.withColumn("kept", passed & (F.coalesce("distance", F.lit(0.0)) <= limit))
