"""Finds licence notices in documents by a positional index of rare words.

Which licence words are rare is counted over all documents.  For every template
whose mandatory phrase stands in a document, the rarest of its words there are
looked up; their postings are intersected by relative position (place in the
document minus place in the template), and the best alignment is accepted if the
mandatory phrase stands there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import hashing, tables
from metricwatch.llm.license_texts import PHRASES, TEMPLATES

RARE_WORDS = 12
LEAST_SCORE = 0.5
SLACK = 2  # words by which an alignment may drift
FOUND = pa.struct([
    ("n_words", pa.int64()), ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))), ("notice", pa.string()),
    ("notice_word", pa.int64()), ("score", pa.float64()), ("labels", pa.list_(pa.string()))])
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split_words(text: str) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))


def _hashes(words: list[str]) -> np.ndarray:
    return hashing.words(pa.array([" ".join(words)]), hashing.NOT_ALPHANUMERIC, hashing.LOWER).hash


class Index:
    """Hashed licence words, phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str, str], ...]):
        split = [(label, split_words(phrase), split_words(text)) for label, phrase, text in templates]
        vocabulary = sorted({w for _, _, text in split for w in text})
        hashes = np.array([_hashes([w])[0] for w in vocabulary], np.uint64)
        order = np.argsort(hashes)
        self.vocabulary, self.hashes = [vocabulary[i] for i in order], hashes[order]
        number = {w: i for i, w in enumerate(self.vocabulary)}
        self.postings = [defaultdict(list) for _ in split]
        for postings, (_, _, text) in zip(self.postings, split):
            for at, w in enumerate(text):
                postings[number[w]].append(at)
        self.labels = [label for label, _, _ in split]
        self.phrases = [(label, split_words(phrase)) for phrase, label in phrases.items()]
        self.mandatory = [phrase for _, phrase, _ in split]

    def of_words(self, words: hashing.Words) -> np.ndarray:
        """Number of each word in the vocabulary, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, words.hash), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words.hash, at, -1)


def places(words: hashing.Words, phrase: list[str]) -> np.ndarray:
    """Where the phrase's words stand consecutively in one text."""
    wanted = _hashes(phrase)
    at = np.flatnonzero(words.hash == wanted[0])
    at = at[at + len(wanted) <= len(words.hash)]
    for i, h in enumerate(wanted):
        at = at[words.hash[at + i] == h]
    doc = np.searchsorted(words.first, at, "right")
    return at[at + len(wanted) <= words.first[doc]]


def _frequencies(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        total = np.zeros(len(index.hashes) + 1, np.int64)
        for part in hashing.portions(batches, 0):
            words = hashing.words(part.column(0), hashing.NOT_ALPHANUMERIC, hashing.LOWER)
            number = index.of_words(words)
            at = np.flatnonzero(number >= 0)
            doc = np.searchsorted(words.first, at, "right")
            seen = np.unique(doc * len(total) + number[at]) % len(total)
            total += np.bincount(seen, minlength=len(total))
            total[-1] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "docs"])
    return rows


def _standing(index: Index, words: hashing.Words) -> dict[int, dict[int, np.ndarray]]:
    """For each text, the templates whose mandatory phrases stand there, and where; of phrases that begin at one word the longest counts."""
    standing: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
    taken = np.zeros(0, np.int64)
    by_length = defaultdict(list)
    for t, phrase in enumerate(index.mandatory):
        by_length[len(phrase)].append(t)
    for length in sorted(by_length, reverse=True):
        found = {t: places(words, index.mandatory[t]) for t in by_length[length]}
        for t, at in found.items():
            at = at[~np.isin(at, taken)]
            doc = np.searchsorted(words.first, at, "right") - 1
            for d in np.unique(doc).tolist():
                standing[d][t] = at[doc == d] - words.first[d]
        taken = np.concatenate([taken, *found.values()])
    return standing


def _align(index: Index, idf: np.ndarray, number: np.ndarray, standing: dict[int, np.ndarray]) -> list[tuple[int, int, float]]:
    """Templates found in one document, the best first: number, where it begins, and the share of rare-word weight that fits.

    ``number`` has the vocabulary number of each of the document's words,
    ``standing`` where the mandatory phrases of templates stand.
    """
    known = np.flatnonzero(number >= 0)
    present = np.unique(number[known])
    matches = []
    for t, inside in sorted(standing.items()):
        postings = index.postings[t]
        own = present[np.isin(present, list(postings))]
        rare = own[np.argsort(-idf[own], kind="stable")[:RARE_WORDS]]
        votes: dict[int, set[int]] = defaultdict(set)
        for at in known[np.isin(number[known], rare)].tolist():
            for place in postings[int(number[at])]:
                for cell in {(at - place) // (SLACK + 1), (at - place + SLACK) // (SLACK + 1)}:
                    votes[cell].add(int(number[at]))
        best = None
        for cell, found in sorted(votes.items()):
            begin = cell * (SLACK + 1)
            length = max(place for w in found for place in postings[w]) + 1
            if len(found) < 2 or not ((inside >= begin - SLACK) & (inside < begin + length + SLACK)).any():
                continue
            score = float(idf[list(found)].sum() / idf[rare].sum())
            if best is None or (score, len(found)) > best[2:]:
                best = (t, max(0, begin), score, len(found))
        if best and best[2] >= LEAST_SCORE:
            matches.append(best)
    return [m[:3] for m in sorted(matches, key=lambda m: m[2:], reverse=True)]


def _scan(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, idf = shared.value
        for part in hashing.portions(batches, 1):
            words = hashing.words(part.column(1), hashing.NOT_ALPHANUMERIC, hashing.LOWER)
            base: dict[int, list[tuple[int, str]]] = defaultdict(list)
            for label, phrase in index.phrases:
                at = places(words, phrase)
                for d, x in zip((np.searchsorted(words.first, at, "right") - 1).tolist(), at.tolist()):
                    base[d].append((x - int(words.first[d]), label))
            standing = _standing(index, words)
            number = index.of_words(words) if standing else None
            out = []
            for d in range(len(part)):
                a, b = int(words.first[d]), int(words.first[d + 1])
                # a template without its mandatory phrase can't match, so only documents with one are aligned
                matches = _align(index, idf, number[a:b], standing[d]) if d in standing else []
                match = matches[0] if matches else None
                named = {label for _, label in base.get(d, ())} | {index.labels[t] for t, _, _ in matches}
                out.append({
                    "n_words": b - a, "places": [{"word": x, "label": label} for x, label in sorted(base.get(d, ()))],
                    "notice": index.labels[match[0]] if match else None, "notice_word": match[1] if match else None,
                    "score": min(1.0, match[2]) if match else 0.0,
                    "labels": sorted(named)})
            found = pa.array(out, FOUND)
            yield pa.RecordBatch.from_arrays([part.column(0), *found.flatten()], ["id", *[f.name for f in found.type]])
    return rows


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: tuple[tuple[str, str, str], ...] = TEMPLATES) -> DataFrame:
    """Licence names and notices in every document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``places`` (each
    place where a phrase's words stand consecutively: its first word's position
    and the label), ``notice`` (label of the best template, or null),
    ``notice_word`` (about where it begins), ``score`` (share of the looked-up
    words' weight that fits the alignment; 0 without a notice) and ``labels``
    (those of all places and of every template found, sorted).  Words are runs of letters A-Z, taken in lower
    case, digits and non-ASCII characters.  Null texts are empty.  Other columns
    are ignored.
    """
    index = Index(phrases, templates)
    context = docs.sparkSession.sparkContext
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    counted = rows.select("text").mapInArrow(_frequencies(context.broadcast(index)), "word long, docs long").groupBy("word").agg(F.sum("docs"))
    count = np.zeros(len(index.hashes) + 1)
    for word, n in counted.collect():  # one row for each licence word
        count[word] = n
    idf = np.log((count[-1] + 1) / (count[:-1] + 1)) + 1e-6
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_scan(context.broadcast((index, idf))), f"id {id_type}, n_words long, places array<struct<word: long, label: string>>, "
                           "notice string, notice_word long, score double, labels array<string>").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document with the places of licence names."""
    found = scan_licenses(tables.read(spark, tables_dir, "documents"))
    words = F.transform("places", lambda x: x.word)
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda x: x.label))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "notice", "notice_word")
