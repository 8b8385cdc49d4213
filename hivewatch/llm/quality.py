"""Rule-based and statistical quality filtering of documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.llm.columns import WHITE, cut, let, once, small, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8          # words of a repeated passage; a power of two
MIN_WORDS = 20      # shorter documents are refused
MAX_REPEATED = 30   # percent of words in repeated passages

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters")


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur twice or more among ``tokens``."""
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))

    def doubled(runs: Column, length: int) -> Column:
        # Hashes of runs of twice the length, each from two neighbouring runs.
        return let(runs, lambda r: F.transform(r, lambda x, i: F.xxhash64(x, F.get(r, i + length))))

    half = WINDOW // 2
    # Runs that would pass the text's end get a small negative number of their own instead.
    windows = let(doubled(doubled(hashes, 1), 2), lambda r: F.transform(r, lambda x, i: F.when(
        i + WINDOW > F.size(r), -i.cast("long") - 1)
        .otherwise(F.xxhash64(x, F.get(r, i + half)))))

    def covered(found: Column) -> Column:
        # Sorted by hash, a repeated window has an equal neighbour.
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda p, i: (F.get(o, i - 1)["h"] == p["h"]) | (F.get(o, i + 1)["h"] == p["h"])),
            lambda p: p["i"])))
        steps = let(starts, lambda s: F.transform(
            s, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - p, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long"))
        .otherwise(covered(found)))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts named in ``STATISTICS``, replacing columns of those names.

    Stutters are words equal to the word before.  A null text counts as empty: all counts are 0.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    of_words = let(words(whole), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
        _repeated_words(w).alias("repeated"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("stutters")))
    symbols = F.length(whole) - F.length(F.regexp_replace(whole, f"[{SYMBOLS}]", ""))
    counted = once(docs, _words=of_words, n_symbols=symbols.cast("long"),
                   n_dup_lines=_repeated_lines(whole).cast("long"))
    return (counted.withColumn("n_words", F.col("_words.n").cast("long"))
            .withColumn("word_chars", F.col("_words.chars").cast("long"))
            .withColumn("n_repeat_words", F.col("_words.repeated").cast("long"))
            .withColumn("n_stutters", F.col("_words.stutters").cast("long")).drop("_words"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


# Usual spread of each statistic below which a difference says nothing about quality.  Most
# clean text has no symbols and no repeats at all, so their own spread is 0.
FLOORS = (0.05, 0.01, 0.15, 0.15, 0.03)
# Share of a group's documents its estimate is fitted to.  Up to as many others may be junk.
COVERAGE = 0.5
# Variance of a normal sample over that of its innermost half, in five dimensions.
CONSISTENCY = 1.91
CUTOFF = 30.0       # squared distance; a normal vector exceeds it once in 60,000 times
_X = tuple(f"_x{i}" for i in range(len(FLOORS)))


def _vector() -> dict[str, Column]:
    """The statistics as measures that do not depend on a document's length.

    Some average words are mixed in, so that a short text's chance extremes count less.
    """
    length = F.log((F.col("word_chars") + 500) / (F.col("n_words") + 100))
    measures = (length, F.col("n_symbols") / (F.col("word_chars") + 100),
                F.col("n_repeat_words") / (F.col("n_words") + 20),
                F.col("n_dup_lines") / (F.col("n_words") + 20),
                F.col("n_stutters") / (F.col("n_words") + 20))
    return dict(zip(_X, measures))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's vector from its group's centre."""
    solved: list[Column] = []
    for i, x in enumerate(_X):
        rest = F.col(x) - F.col(f"_m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"_l{i}{j}") * y
        solved.append(rest / F.col(f"_l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factored(groups: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``_l`` of each group's covariance ``_c``."""
    for j in range(len(_X)):
        done = sum((F.col(f"_l{j}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
        groups = once(groups, **{f"_l{j}{j}": F.sqrt(F.col(f"_c{j}{j}") - done)})
        for i in range(j + 1, len(_X)):
            done = sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"_l{i}{j}", (F.col(f"_c{i}{j}") - done) / F.col(f"_l{j}{j}"))
    kept = [c for c in groups.columns if not c.startswith("_c")]
    return small(cut(groups.select(*kept)))


def robust_estimates(vectors: DataFrame, steps: int = 2) -> DataFrame:
    """Centre and covariance factor of each ``_group`` by minimum covariance determinant.

    Starts from medians and quartiles, then repeatedly refits mean and covariance to the
    half of the group nearest to the last estimate.  Each step can only shrink the
    determinant.  All documents take part in every step.  They stay where they are: only partial
    results and the estimates, one row per group, move.
    """
    quartiles = vectors.groupBy("_group").agg(*[
        F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"_q{i}") for i, x in enumerate(_X)])
    start = quartiles.select("_group", *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(len(_X))], *[
        (F.pow((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349, 2) + FLOORS[i] ** 2
         if i == j else F.lit(0.0)).alias(f"_c{i}{j}") for i in range(len(_X)) for j in range(i + 1)])
    estimate = _factored(start)
    for _ in range(steps):
        placed = vectors.join(estimate, "_group").select("_group", *_X, _distance().alias("_d"))
        reach = small(cut(placed.groupBy("_group").agg(F.percentile_approx("_d", COVERAGE).alias("_reach"))))
        inner = placed.join(reach, "_group").where("_d <= _reach")
        estimate = _factored(inner.groupBy("_group").agg(
            *[F.avg(x).alias(f"_m{i}") for i, x in enumerate(_X)],
            *[(F.covar_pop(_X[i], _X[j]) * CONSISTENCY + (FLOORS[i] ** 2 if i == j else 0.0))
              .alias(f"_c{i}{j}") for i in range(len(_X)) for j in range(i + 1)]))
    return estimate


def judge_statistics(counted: DataFrame, groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to rows of ``text_statistics``.

    A document that fails no fixed rule is refused if its statistics lie too far from what is
    usual for its language and source.  A null language or source is a value of its own.  A
    group of one or of equal documents keeps them all.
    """
    vectors = counted.withColumns({"_group": F.struct(*[F.col(f"`{g}`") for g in groups])} | _vector())
    fair = vectors.where(~base_failed())
    judged = vectors.join(robust_estimates(fair), "_group", "left").withColumns(
        {"base_failed": base_failed(), "distance": _distance()})
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    own = [f"`{c}`" for c in counted.columns if c not in ("base_failed", "distance", "kept")]
    return judged.withColumn("kept", kept).select(*own, "base_failed", "distance", "kept")


def quality_filter(docs: DataFrame, text: str = "text",
                   groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """The documents that pass the fixed rules and are no outliers, with their own columns.

    Equal rows share their fate.  Null texts are empty and therefore refused.
    """
    identity = F.struct(*[F.xxhash64(F.lit(seed), *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0"))
                                                    for c in (text, *groups)]) for seed in (1, 2)])
    counted = text_statistics(docs.select(F.col(f"`{text}`"), *[f"`{g}`" for g in groups],
                                          identity.alias("_identity")), text).drop(text)
    refused = judge_statistics(cut(counted), groups).where(~F.col("kept")).select("_identity").distinct()
    return docs.withColumn("_identity", identity).join(refused, "_identity", "left_anti").select(
        *[f"`{c}`" for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    return judge_statistics(cut(counted)).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance")
