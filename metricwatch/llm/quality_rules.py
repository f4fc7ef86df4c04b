"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Counts of each whole text become a vector of transformed shares.  For every
language and source, a minimum-covariance-determinant estimate gives the centre
and covariance of the half of the documents that lie closest together; documents
far from it by Mahalanobis distance are rejected.  Everything is expressed in
DataFrame functions; the estimate needs a few passes over the small table of
vectors, not over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.llm import tables

WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

STATISTICS = ("x0", "x1", "x2", "x3")
# Spread that every statistic has at least: most documents have no symbols or
# repeats at all, and without it any single one would be infinitely far off.
LEAST_SPREAD = (0.1, 0.05, 0.1, 0.1)
CORE = 0.5  # share of documents that the estimate rests on
STEPS = 4
LEAST_GROUP = 40
MEDIAN_CHI2 = 3.357  # of as many degrees of freedom as there are statistics
FARTHEST = 6.0  # Mahalanobis distance


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of it.

    ``n_words`` (separated by ASCII white space), ``word_chars`` (characters in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_capitals`` (A-Z),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in five-word windows that the text holds twice or
    more).  All are 0 for a null text.
    """
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    split = docs.select(
        *others, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("_lines"))
    hashed = split.select(
        *others, "n_symbols", "n_capitals", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"))
    last = F.size("_hashes") - REPEAT_WINDOW
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_hashes", i + j) for j in range(REPEAT_WINDOW)])))
    windowed = hashed.withColumn("_windows", F.coalesce(windows, F.array().cast("array<bigint>"))).drop("_hashes")
    # few texts repeat a window; only theirs are sorted to find the places
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                    F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    by_hash = windowed.withColumn("_placed", placed).drop("_windows")
    same = lambda x, i: F.coalesce(F.get("_placed", i).w == x.w, F.lit(False))
    repeated = F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = by_hash.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x.i))).drop("_placed")
    new_words = F.transform("_starts", lambda at, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(REPEAT_WINDOW))))
    total = F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0))
    return starts.withColumn("n_repeat_words", total.cast("long")).drop("_starts")


def _statistics() -> list[Column]:
    """Word length and the shares of symbols, capitals and repeats, transformed so that their spread depends less on their size."""
    share = lambda n, of: F.sqrt(F.col(n) / F.greatest(F.col(of), F.lit(1)))
    values = (F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
              share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_repeat_words", "n_words"))
    return [v.alias(name) for v, name in zip(values, STATISTICS)]


def _estimates(core: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's rows."""
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]
    found = core.groupBy("group").agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)],
        *[(F.covar_pop(STATISTICS[i], STATISTICS[j]) + (LEAST_SPREAD[i] ** 2 if i == j else 0)).alias(f"c{i}{j}") for i, j in pairs])
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - reduce(Column.__add__, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
        found = found.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return found.drop(*[f"c{i}{j}" for i, j in pairs])


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance from their group's estimate."""
    joined = rows.join(bounded_broadcast(estimates.withColumnRenamed("group", "_group")), F.col("group") == F.col("_group"), "left")
    for i, x in enumerate(STATISTICS):
        rest = F.col(x) - F.col(f"m{i}") - reduce(Column.__add__, [F.col(f"l{i}{k}") * F.col(f"_y{k}") for k in range(i)], F.lit(0.0))
        joined = joined.withColumn(f"_y{i}", rest / F.col(f"l{i}{i}"))
    d2 = reduce(Column.__add__, [F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(len(STATISTICS))])
    return joined.select(*rows.columns, d2.alias("d2"))


def _closest(rows: DataFrame) -> DataFrame:
    """The closest share ``CORE`` of each group's rows."""
    limits = rows.groupBy("group").agg(F.percentile_approx("d2", CORE, 10_000).alias("limit")).withColumnRenamed("group", "_group")
    return rows.join(bounded_broadcast(limits), F.col("group") == F.col("_group")).where("d2 <= limit").drop("limit", "_group", "d2")


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` with ``distance`` from the centre of their ``group`` by its minimum covariance determinant.

    The search starts from the rows closest to the medians, and each step
    estimates anew from the closest half.  The covariance is scaled so that the
    median distance is that of a normal distribution, but never made smaller.
    """
    medians = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5, 10_000).alias(f"m{i}") for i, x in enumerate(STATISTICS)])
    start = medians.select("*", *[F.lit(LEAST_SPREAD[i] if i == j else 0.0).alias(f"l{i}{j}") for i in range(len(STATISTICS)) for j in range(i + 1)])
    estimates = tables.stored(start, "estimates")
    for _ in range(STEPS):
        estimates = tables.stored(_estimates(_closest(_distances(rows, estimates))), "estimates")
    far = _distances(rows, estimates)
    scale = far.groupBy("group").agg(F.greatest(F.percentile_approx("d2", 0.5, 10_000) / MEDIAN_CHI2, F.lit(1.0)).alias("scale"))
    scale = bounded_broadcast(tables.stored(scale.withColumnRenamed("group", "_group"), "scales"))
    return far.join(scale, F.col("group") == F.col("_group"), "left").select(*rows.columns, F.sqrt(F.col("d2") / F.col("scale")).alias("distance"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The counts of every document and whether it is kept.

    ``base_failed``: fewer than ten words, or more than a fifth of them in
    repeated windows.  Other documents are kept if they lie at most six robust
    standard distances from the centre of their language and source.  A source
    with fewer than 40 such documents in a language is judged with all others of
    that kind together; if these are too few as well, they are kept.  Null
    languages and sources count as values of their own.  Returns one row per row
    of ``docs``: ``row_key`` (a hash of id and text), the id, the counts,
    ``base_failed``, ``distance`` (null if not judged) and ``kept``.
    """
    picked = docs.select(F.xxhash64(docs[id_col], docs[text_col]).alias("row_key"), docs[id_col].alias("id"), docs[text_col].alias("text"),
                         F.xxhash64(docs[lang_col], F.lit(0), docs[source_col]).alias("group"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = tables.stored(text_counts(picked).withColumn("base_failed", failed), "text-counts")
    passed = counted.where("NOT base_failed")
    sizes = lambda rows: rows.groupBy("group").agg(F.count("*").alias("size")).where(f"size < {LEAST_GROUP}").select(F.col("group").alias("_small"))
    pooled = passed.join(bounded_broadcast(tables.stored(sizes(passed), "small-groups")), F.col("group") == F.col("_small"), "left").select(
        *[c for c in passed.columns if c != "group"], F.when(F.col("_small").isNull(), F.col("group")).otherwise(0).alias("group"), *_statistics())
    enough = pooled.where("group = 0").limit(LEAST_GROUP).count() >= LEAST_GROUP
    judged = robust_distances(pooled if enough else pooled.where("group <> 0"))
    columns = ["row_key", "id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words", "base_failed"]
    unknown = F.lit(None).cast("double").alias("distance")
    rest = counted.where("base_failed").select(*columns, unknown)
    if not enough:
        rest = rest.union(pooled.where("group = 0").select(*columns, unknown))
    verdict = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)
    return judged.select(*columns, "distance").union(rest).withColumn("kept", verdict).withColumnRenamed("id", id_col)


def drop_rejected(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    rejected = judge(docs, id_col, text_col, lang_col, source_col).where("NOT kept").select("row_key").distinct()
    return docs.join(rejected, F.xxhash64(docs[id_col], docs[text_col]) == rejected.row_key, "left_anti")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(tables.read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
