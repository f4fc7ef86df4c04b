"""Removal of lines that repeat an earlier line of the corpus, give or take an edit or a few words.

Equal lines are found by hash.  For lines within ``edits`` edits the join is
partition-based: a line of some length is split into ``edits + 1`` segments, of
which at least one stays whole, so it occurs in the other line near its place.
An index holds each line's segments under its length; other lines probe it with
the few substrings that can match.  A banded edit distance decides.

One other word costs several edits of characters, so lines are also compared word
by word, in the same way.  Longer lines may differ in more words: one more each
time the number of words doubles, as the keys to probe grow with its cube.

Most lines resemble no other, and a few keys tell: lines that differ in ``d``
words or fewer share two of their ``d + 2`` first words, in whatever order words are
ranked.  The longest rank first here, as they are rare.  Only lines that share such
a pair of words with a different line get segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.llm import tables

EDITS = 1
LEAST_CHARS = 20
LEAST_CHARS_PER_EDIT = 40
MOST_BROADCAST = 1 << 20  # hashes of lines sent to every task; more are shuffled
LEAST_WORDS = (5, 40, 80, 160)  # words that a line needs to differ in one word, two, three and four


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line."""
    begin = F.floor(length * i / (edits + 1)).cast("int")
    return begin, F.floor(length * (i + 1) / (edits + 1)).cast("int") - begin


def _index_keys(line: Column, length: Column, edits: int) -> list[Column]:
    keys = []
    for i in range(edits + 1):
        begin, size = _segment(length, i, edits)
        keys.append(F.xxhash64(length, F.lit(i), F.substring(line, begin + 1, size)))
    return keys


def _moves(edits: int) -> list[tuple[int, int, int]]:
    """How much shorter the other line is, the number of its segment, and how far that may have moved.

    With ``i`` segments to its left and ``edits - i`` to its right, a whole
    segment can't have moved further than the edits left for either side allow.
    """
    return [(shorter, i, moved) for shorter in range(edits + 1) for i in range(edits + 1)
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)]


def _probe_keys(line: Column, whole: Column, edits: int) -> list[Column]:
    """Substrings that may equal a segment of an equally long or shorter line."""
    keys = []
    for shorter, i, moved in _moves(edits):
        begin, size = _segment(whole - shorter, i, edits)
        keys.append(F.xxhash64(whole - shorter, F.lit(i), F.substring(line, begin + moved + 1, size)))
    return keys


def _words_allowed(n: Column) -> Column:
    """In how many words a line of ``n`` words may differ from one that isn't shorter."""
    return sum(F.when(n >= least, 1).otherwise(0) for least in LEAST_WORDS)


def _told_by_words(n: Column, edits: int) -> Column:
    """Whether lines within ``edits`` edits of a line of ``n`` words are within its budget of words as well: each edit changes two words at most."""
    return _words_allowed(n - edits) >= 2 * edits


def _word_keys(words: Column, n: Column, role: int) -> Column:
    """Runs of words that are segments of the line (role 1) or may equal one of an equally long or shorter line (role 2)."""
    none = F.array().cast("array<struct<edits: int, shorter: int, i: int, moved: int>>")
    found = none
    for edits, least in enumerate(LEAST_WORDS, 1):
        moves = _moves(edits) if role == 2 else [(0, i, 0) for i in range(edits + 1)]
        wanted = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(("edits", "shorter", "i", "moved"), (edits, *m))]) for m in moves])
        # a line a little above the range of this budget may have a shorter partner in it
        above = LEAST_WORDS[edits] + (edits if role == 2 else 0) if edits < len(LEAST_WORDS) else None
        inside = (n >= least) if above is None else (n >= least) & (n < above)
        found = F.concat(found, F.when(inside, wanted).otherwise(none))

    def key(x: Column) -> Column:
        begin, size = _segment(n - x.shorter, x.i, x.edits)
        return F.xxhash64(F.lit("words"), x.edits, n - x.shorter, x.i, F.slice(words, begin + x.moved + 1, size))

    return F.transform(found, key)


def _word_codes(words: Column) -> Column:
    """The line with one character for each word, by hash; two words share one with a probability of 2**-20."""
    code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(1 << 20)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")


def _lines(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    rows = tables.keyed(docs, id_col, text_col).select("key", "id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return rows.withColumn("length", F.length("line")).where(F.col("length") >= least).withColumn("hash", F.xxhash64("line"))


def _with_rare_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """``hash`` and ``pairs``: hashes of pairs among the line's longest words, of which lines within the budgets share one.

    Null for a line with too few different words to tell, which may resemble any line.
    """
    # longest first, then by hash, as one number for each word
    rank = lambda word: F.shiftleft(-F.least(F.length(word), F.lit(1 << 14)).cast("long"), 48) + F.xxhash64(word).bitwiseAND((1 << 48) - 1)
    words = lines.select("hash", F.split("line", " ").alias("words"))
    # an edit of a character changes one word, or parts or joins two
    differ = F.greatest(_words_allowed(F.size("words")), F.lit(2 * edits))
    # each step is used several times in the next, so Spark computes it once
    ranked = words.select("hash", differ.alias("differ"), F.sort_array(F.array_distinct(F.transform("words", rank))).alias("ranked"))
    most = max(len(LEAST_WORDS), 2 * edits) + 2
    pairs = [F.when(F.col("differ") + 2 > j, F.xxhash64(F.get("ranked", F.lit(i)), F.get("ranked", F.lit(j)))) for j in range(most) for i in range(j)]
    return ranked.select("hash", F.when(F.size("ranked") >= 2 * F.col("differ") + 2, F.array_compact(F.array(*pairs))).alias("pairs"))


def _similar_somewhere(lines: DataFrame, edits: int) -> DataFrame:
    """``hash`` of the lines that may have a partner."""
    pairs = tables.stored(_with_rare_pairs(lines, edits), "line-word-pairs")
    each = pairs.select("hash", F.explode("pairs").alias("pair"))
    shared = each.groupBy("pair").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least < most").select("pair")
    found = each.join(shared, "pair", "left_semi").select("hash").union(pairs.where("pairs IS NULL").select("hash"))
    found = tables.stored(found.distinct(), "paired-lines")
    tables.discard(pairs)
    return found


def _candidates(lines: DataFrame, edits: int) -> DataFrame:
    """``hash``, ``segment`` and ``role`` for each segment that a line shares with a different line."""
    line, length, words = F.col("line"), F.col("length"), F.col("words")
    none = F.array().cast("array<long>")
    long = (length >= LEAST_CHARS_PER_EDIT * edits) & ~_told_by_words(F.size(words), edits)

    def marked(of_chars, role: int) -> Column:
        return F.concat(F.when(long, F.array(*of_chars(line, length, edits))).otherwise(none), _word_keys(words, F.size(words), role))

    # runs of words are compared by the hashes of their words, each computed once
    worded = lines.withColumn("words", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)))
    parts = lambda of_chars, role: worded.select("hash", F.explode(marked(of_chars, role)).alias("segment"))
    index = parts(_index_keys, 1)
    held = index.groupBy("segment").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
    # every line finds its own segments, so another line must have one too
    probe = parts(_probe_keys, 2).join(held, "segment").where("hash <> least OR hash <> most").select("hash", "segment").distinct()
    probe = tables.stored(probe, "line-probes")
    index = index.join(probe.select("segment").distinct(), "segment", "left_semi").select("hash", "segment").distinct()
    return probe.withColumn("role", F.lit(2)).union(index.withColumn("role", F.lit(1)))


def later_of_near_lines(lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """Hashes of the lines that have a different line before them within ``edits`` edits, or within the words allowed.

    ``firsts`` has the place ``first`` where each ``hash`` stands first.
    """
    long = lines.where(F.col("length") >= LEAST_CHARS_PER_EDIT).select("hash", "line", "length")
    paired = _similar_somewhere(long, edits)
    texts = long.join(bounded_broadcast(paired, MOST_BROADCAST), "hash", "left_semi").groupBy("hash", "length").agg(F.min("line").alias("line"))
    words = F.split("line", " ")
    texts = tables.stored(texts.join(firsts, "hash").select("*", _word_codes(words).alias("codes"), _words_allowed(F.size(words)).alias("allowed"),
                                                          _told_by_words(F.size(words), edits).alias("wordy")), "candidate-lines")
    parts = tables.stored(_candidates(texts.select("hash", "line", "length"), edits), "line-candidates")
    # the codes are enough for a line with many words, so its text isn't shuffled
    compared = texts.withColumn("line", F.when(~F.col("wordy"), F.col("line")))
    index, probe = (parts.where(F.col("role") == role).join(compared, "hash").select(
        F.col("segment").alias(f"part_{name}"), F.col("hash").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("line", "length", "first", "codes", "allowed")])
        for name, role in (("a", 1), ("b", 2)))
    chars = (F.least("length_a", "length_b") >= LEAST_CHARS_PER_EDIT * edits) & (F.levenshtein("line_a", "line_b", edits) > 0)
    # different lines whose words have the same codes are as good as equal
    alike = (F.col("a") != F.col("b")) & F.expr("least(allowed_a, allowed_b) > 0 AND levenshtein(codes_a, codes_b, least(allowed_a, allowed_b)) >= 0")
    # semi-joins: a line with thousands of near copies still gives one row
    near = lambda one, other: (F.col("part_a") == F.col("part_b")) & (F.col(f"first_{other}") < F.col(f"first_{one}")) & (alike | chars)
    later = index.join(probe, near("a", "b"), "left_semi").select(F.col("a").alias("hash")).union(
        probe.join(index, near("b", "a"), "left_semi").select("b")).distinct()
    later = tables.stored(later, "later-lines")
    for done in (paired, texts, parts):
        tables.discard(done)
    return later


def drop_near_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS) -> DataFrame:
    """``docs`` with shortened texts, and the columns ``n_lines`` and ``n_lines_removed``.

    Lines are parted by a line feed.  A line of 20 characters or more goes if an
    equal one stands earlier in the corpus; one of 40 characters or more for each
    allowed edit also goes if a different line within ``edits`` edits first stands
    earlier, whether or not that one stays.  So does one of 40 characters or more
    if one stands earlier that differs, by words put in, left out or replaced, in
    one word (both have 5 words or more), two (40), three (80) or four (160);
    words are parted by single blanks.  Earlier means a smaller id (null is
    the smallest) or higher up in the same text.  Shorter lines always stay.
    Rows with the same id and text count as one and keep the same lines; null
    texts stay null and have no lines.
    """
    lines = _lines(docs, id_col, text_col, LEAST_CHARS)
    firsts = tables.stored(lines.groupBy("hash").agg(F.min(F.struct("id", "key", "at")).alias("first")), "first-lines")
    stay = firsts.join(later_of_near_lines(lines, firsts, edits), "hash", "left_anti").select(
        F.col("first.key").alias("_of"), F.col("first.at").alias("at"))
    places = stay.groupBy("_of").agg(F.sort_array(F.collect_list("at")).alias("_at"))
    # the sorted places become one flag per line
    before = lambda i: F.coalesce(F.get("_at", i - 1), F.lit(-1))
    flags = F.flatten(F.transform("_at", lambda at, i: F.concat(F.array_repeat(F.lit(False), at - before(i) - 1), F.array(F.lit(True)))))
    marked = places.select("_of", flags.alias("stays"))
    # a row is kept as one value, so that its columns may have any name
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(docs[id_col], docs[text_col]).alias("key"))
    text = F.col("row")[text_col]
    joined = rows.join(marked, F.col("key") == F.col("_of"), "left").withColumn("lines", F.split(text, "\n"))
    kept = F.filter("lines", lambda line, i: (F.length(line) < LEAST_CHARS) | F.coalesce(F.get("stays", i), F.lit(False)))
    count = lambda lines: F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long")
    done = joined.withColumn("kept", kept)
    others = [(F.array_join("kept", "\n") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_lines_removed")]
    return done.select(*others, count("lines").alias("n_lines"), (count("lines") - count("kept")).alias("n_lines_removed"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that stand earlier in the corpus, give or take an edit or a few words."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_near_lines(docs)
