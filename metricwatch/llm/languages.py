"""Languages of a text as a mixture, by expectation-maximisation.

Letter trigrams of labelled texts give each language a distribution.  A text is
taken as drawn from a mixture of these; expectation-maximisation estimates its
proportions, and a penalised likelihood (BIC) selects how many languages it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import hashing, tables

BUCKETS = 1 << 16  # trigrams are hashed to so many
PRIOR = 1000.0  # trigrams' worth of the average language mixed into each
PASSES = 10


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, trigram bucket and count for all trigrams with a letter; lower case, other characters as one kind."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join([f" {t} " for t in texts]).encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    if len(codes) < 3:
        return (np.zeros(0, np.int64),) * 3
    bucket = (hashing.mix(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]) % np.uint64(BUCKETS)).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    use = letter[1:-1] | letter[:-2] & letter[2:]
    use &= doc[:-2] == doc[2:]
    keys, count = np.unique(doc[1:-1][use] * BUCKETS + bucket[use], return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for part in hashing.portions(batches, 1):
        doc, bucket, count = trigrams(part.column(1).to_pylist())
        names, number = np.unique(np.array(part.column(0).to_pylist(), object), return_inverse=True)
        for k, name in enumerate(names):
            own = number[doc] == k
            total[name] += np.bincount(bucket[own], count[own], BUCKETS).astype(np.int64)
    for name, count in total.items():
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(count[at])], ["lang", "bucket", "n"])


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, sorted, and the probability of each trigram bucket (rows) in each.

    All rows with a label count.  The result has a fixed size per language.
    """
    rows = labelled.where(labelled[lang_col].isNotNull()).select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text"))
    counted = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[counted["bucket"], np.searchsorted(langs, counted["lang"]) if langs else []] = counted["n"]
    average = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + BUCKETS)
    return langs, ((counts + PRIOR * average) / (counts.sum(0) + PRIOR)).astype(np.float32)


def proportions(doc: np.ndarray, count: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture of each text that has trigrams, and how many of its largest languages the penalised likelihood selects.

    ``doc`` is sorted; ``chance`` has each trigram's probability in each language.
    """
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    own = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(doc))))
    total = np.add.reduceat(count, first)
    share = np.full((len(first), chance.shape[1]), 1 / chance.shape[1], np.float32)
    for _ in range(PASSES):
        part = chance * share[own]
        part *= (count / part.sum(1))[:, None].astype(np.float32)
        share = np.add.reduceat(part, first) / total[:, None].astype(np.float32)
    order = np.argsort(-share, axis=1, kind="stable")
    largest = np.take_along_axis(share, order, 1)
    mixed = np.cumsum(np.take_along_axis(chance, order[own], 1) * largest[own], 1) / np.cumsum(largest, 1)[own]
    likelihood = np.add.reduceat(np.log(mixed) * count[:, None], first)
    penalty = np.arange(chance.shape[1]) * np.log(total)[:, None] / 2
    return share, (likelihood - penalty).argmax(1) + 1


def _predict(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, chance = shared.value
        for part in hashing.portions(batches, 1):
            doc, bucket, count = trigrams(part.column(1).to_pylist())
            found: list[list[dict]] = [[] for _ in range(len(part))]
            if langs and len(doc):
                share, size = proportions(doc, count, chance[bucket])
                order = np.argsort(-share, axis=1, kind="stable")
                for d, own, k, at in zip(np.unique(doc).tolist(), share, size.tolist(), order):
                    held = own[at[:k]] / own[at[:k]].sum()
                    found[d] = [{"lang": langs[j], "share": float(x)} for j, x in zip(at[:k].tolist(), held)]
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind)], ["id", "languages"])
    return rows


def detect_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every text with their shares, the largest first.

    Returns one row per row of ``docs``: the id and ``languages``.  The array is
    empty for texts that are null or have no letter, and if the model knows no
    language.  Equal shares are ordered by name.  Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_predict(shared), f"id {id_type}, languages array<struct<lang: string, share: double>>").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from four fifths of them; ``held_out`` marks the others."""
    docs = tables.read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = detect_languages(docs, learn(docs.where(~held_out)))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main.lang, F.lit("und")).alias("lang_pred"),
                        F.coalesce(F.least(main.share, F.lit(1.0)), F.lit(0.0)).alias("score"), "languages")
