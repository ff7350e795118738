"""Quality rules: per-text statistics, and outliers by robust Mahalanobis distance.

Each (language, source) gets a minimum-covariance-determinant estimate of its
normal texts. Concentration steps refit mean and covariance on the three quarters
of the texts that lie closest, from several starts; the fit with the smallest
determinant goes on until it shrinks no further. The fewer texts a group has, the
more its estimate is drawn to that of its language, and a language's to that of
all texts. Everything is built-in expressions and aggregations over a few numbers
per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import broadcast_if_small, read_table, stored, words

#: Words per window when looking for repeated wording within a text.
WINDOW = 8
#: Share of each group's texts that a fit rests on, and the factor that makes the
#: covariance of that central share comparable with a normal distribution's.
CORE_SHARE, CONSISTENCY = 0.75, 1.49
#: Concentration steps from every start, and steps at most with the best fit.
FIRST_STEPS, MAX_STEPS = 2, 10
#: Smallest standard deviation per feature, in the order of ``_features``. Most texts
#: have no symbol or repeated line at all, and one must not make a text an outlier.
LEAST_SPREAD = (0.04, 0.25, 0.3, 0.08)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, also where ``use`` has lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""

    def covered(ranked: Column) -> Column:
        twin = lambda e, i: F.coalesce(F.get(ranked, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(ranked, i + 1)["h"] == e["h"], F.lit(False))
        starts = F.array_sort(F.transform(F.filter(ranked, twin), lambda e: e["i"]))
        # Each start adds the words up to the next start, a whole window at most.
        return _bound(starts, lambda s: F.aggregate(F.transform(s, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW)))), F.lit(0).cast("long"), lambda a, x: a + x))

    return _bound(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append a struct ``stats``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (all long).

    A NULL text counts as empty. A column called ``stats`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    line_keys = F.transform(lines, lambda x: F.xxhash64(x))
    rows = docs.select(
        F.struct("*").alias("row"),
        words(F.col(text_col)).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bound(line_keys, lambda k: F.size(k) - F.size(F.array_distinct(k))).cast("long").alias("n_dup_lines"),
    )
    n = F.size("words")
    word_keys = F.transform("words", lambda w: F.xxhash64(w))
    windows = F.when(n >= WINDOW, _bound(word_keys, lambda k: F.transform(F.sequence(F.lit(1), F.size(k) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(k, i, WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    repeated = _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_repeated_words(h)))
    stats = F.struct(
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
    )
    return rows.select("row", stats.alias("stats")).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "stats"], "stats")


def fails_base_rules(stats: Column) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def _features() -> list[Column]:
    """Statistics on scales where normal texts spread evenly; short texts are drawn to the middle."""
    n = F.col("stats.n_words")
    return [
        F.log((F.col("stats.word_chars") + 5 * 25) / (n + 25)),
        F.log1p(100 * F.col("stats.n_symbols") / (F.col("stats.word_chars") + 100)),
        F.log1p(100 * F.col("stats.n_dup_lines") / (n + 100)),
        F.col("stats.n_repeat_words") / (n + 25),
    ]


def _factors(sums: DataFrame, d: int) -> DataFrame:
    """Append the Cholesky factor of the covariance, as columns l_i_j, and the logarithm of its determinant."""
    cov = {}
    for i in range(d):
        for j in range(i + 1):
            cov[i, j] = (F.col(f"s_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")) * CONSISTENCY
        cov[i, i] = F.greatest(cov[i, i], F.lit(0.0)) + LEAST_SPREAD[i] ** 2
    out = sums
    for i in range(d):
        for j in range(i + 1):
            rest = cov[i, j]
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.withColumn("log_det", 2 * sum(F.log(f"l_{i}_{i}") for i in range(d)))


def _whitening(sums: DataFrame, d: int) -> DataFrame:
    """Append the inverse of the Cholesky factor, as columns w_i_j, and drop the factor."""
    out = _factors(sums, d)
    for i in range(d):  # forward substitution
        for j in range(i + 1):
            rest = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            out = out.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    return out.drop(*[f"l_{i}_{j}" for i in range(d) for j in range(i + 1)])


def _distance(d: int) -> Column:
    """Squared Mahalanobis distance of x from the joined group's estimate."""
    total = F.lit(0.0)
    for i in range(d):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col("x")[j] - F.col(f"m_{j}"))
        total = total + part * part
    return total


def _refit(near: DataFrame, d: int) -> DataFrame:
    """Estimates per (group, start) from the share of its rows (group, start, x, distance) that lies closest."""
    moments = [F.avg(F.col("x")[i]).alias(f"m_{i}") for i in range(d)] + [F.avg(F.col("x")[i] * F.col("x")[j]).alias(f"s_{i}_{j}") for i in range(d) for j in range(i + 1)]
    keys = ["group", "start"]
    cuts = stored(near.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"), F.count("*").alias("n")), "quality-cuts")
    core = near.join(broadcast_if_small(cuts), keys).where("distance <= cut").groupBy(*keys).agg(F.max("n").alias("n"), *moments)
    return stored(_whitening(core, d), "quality-estimates")


def robust_estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per group, from rows (group, x array<double>).

    Returns per group: n, means m_i, mean products s_i_j, log_det and whitening
    factors w_i_j. Cuts are approximate percentiles, so a rerun may differ slightly.
    """
    d = len(LEAST_SPREAD)
    quarters = points.groupBy("group").agg(*[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in range(d)])
    off = [F.abs(F.col("x")[i] - F.col(f"q_{i}")[1]) for i in range(d)]
    plain = [off[i] / LEAST_SPREAD[i] for i in range(d)]
    scaled = [off[i] / F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i])) for i in range(d)]
    # Starts: distance from the medians in fixed units, in units of the quartiles, and by the worst statistic alone.
    starts = F.array(sum(p * p for p in plain), sum(p * p for p in scaled), F.greatest(*scaled))
    near = points.join(broadcast_if_small(stored(quarters, "quality-quartiles")), "group").select("group", "x", F.posexplode(starts).alias("start", "distance"))
    for step in range(FIRST_STEPS):
        fits = _refit(near, d)
        near = points.join(broadcast_if_small(fits), "group").select("group", "start", "x", _distance(d).alias("distance"))
    smallest = lambda rows: stored(rows.groupBy("group").agg(F.min_by(F.struct(*fits.columns), F.struct("log_det", "start")).alias("fit")).select("fit.*"), "quality-fits")
    best = last = smallest(fits)
    for step in range(MAX_STEPS):
        near = points.join(broadcast_if_small(last), "group").select("group", "start", "x", _distance(d).alias("distance"))
        last = _refit(near, d)
        shrunk = last.join(best.select("group", F.col("log_det").alias("before")), "group").where("log_det < before - 0.01")
        if shrunk.isEmpty():
            break
        best = smallest(best.unionByName(last))
    return best.drop("start")


def drawn_to_parents(fits: DataFrame, parents: DataFrame, pull: int) -> DataFrame:
    """Estimates of the groups two levels below the top, each drawn to its parent's as if by ``pull`` texts.

    ``parents`` has (group, parent); the top's parent is NULL.
    """
    d = len(LEAST_SPREAD)
    moments = [f"m_{i}" for i in range(d)] + [f"s_{i}_{j}" for i in range(d) for j in range(i + 1)]
    fits = stored(fits.select("group", "n", *moments).join(parents, "group"), "quality-moments")
    level = fits.where("parent IS NULL")
    own = F.col("n") / (F.col("n") + pull)
    for _ in range(2):
        above = level.select(F.col("group").alias("parent"), *[F.col(c).alias(f"above_{c}") for c in moments])
        level = fits.join(above, "parent").select("group", "n", *[(own * F.col(c) + (1 - own) * F.col(f"above_{c}")).alias(c) for c in moments])
    return stored(_whitening(level, d), "quality-drawn")


def judge_quality(docs: DataFrame, max_distance: float = 5.0, pull: int = 200) -> DataFrame:
    """Append ``stats``, ``base_failed`` and ``kept`` to documents with doc_id, text, lang, source.

    A text is kept if it passes the base rules and lies within ``max_distance``
    robust standard deviations of the normal texts of its language and source.
    A group's estimate is drawn to that of its language as if by ``pull`` texts,
    and a language's likewise to that of the whole table. NULL languages and
    sources are groups of their own; NULL and empty texts fail the base rules.
    Columns of the same names are replaced; rows may repeat; an empty table
    gives an empty one.
    """
    judged = text_statistics(docs)
    judged = judged.withColumn("base_failed", fails_base_rules(F.col("stats")))
    # Stored with their texts: the fit and the verdict read the statistics many times.
    return _verdicts(stored(judged, "judged-texts"), max_distance, pull)


def _verdicts(judged: DataFrame, max_distance: float, pull: int) -> DataFrame:
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
    levels = [F.xxhash64(F.lit(2), name("lang"), name("source")), F.xxhash64(F.lit(1), name("lang")), F.xxhash64(F.lit(0)), F.lit(None).cast("long")]
    groups = F.array(*[F.struct(g.alias("group"), p.alias("parent")) for g, p in zip(levels, levels[1:])])
    points = stored(judged.where(~F.col("base_failed")).select(F.array(*_features()).alias("x"), F.inline(groups)), "quality-points")
    parents = points.groupBy("group").agg(F.max("parent").alias("parent"))
    estimates = drawn_to_parents(robust_estimates(points.drop("parent")), parents, pull)
    rows = judged.select(F.struct("*").alias("row"), F.array(*_features()).alias("x"), levels[0].alias("group"))
    rows = rows.join(broadcast_if_small(estimates), "group", "left")
    # Only groups without any text that passes the base rules have no estimate.
    kept = ~F.col("row.base_failed") & F.coalesce(_distance(len(LEAST_SPREAD)) <= max_distance**2, F.lit(True))
    return rows.select("row", kept.alias("kept")).select(*[F.col("row")[c].alias(c) for c in judged.columns if c != "kept"], "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    stats = text_statistics(docs).withColumn("base_failed", fails_base_rules(F.col("stats"))).drop("text")
    return _verdicts(stored(stats, "text-statistics"), 5.0, 200).select("doc_id", "stats.*", "base_failed", "kept")
