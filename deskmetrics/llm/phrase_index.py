"""A positional inverted index over documents, and the search for benchmark phrases in it.

The index is kept in segments, each for some thousand documents: a list of
terms and, for each, the ascending positions where it stands.  A phrase is
found by intersecting its terms' lists, moved by the terms' offsets, from the
rarest term on.  Each task searches whole segments, so no list of a frequent
word is ever gathered in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved

WINDOW_WORDS = 13
#: A segment ends with the document that takes it to so many words.
SEGMENT_WORDS = 1 << 20
#: So many benchmark items are searched for at once; further ones in further passes over the index.
ITEMS_AT_ONCE = 20_000
_KEPT = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 else 32 for x in range(256))
_SEGMENT = "segment string, doc_ids array<long>, n_words array<long>, terms binary, list_ends binary, positions binary"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII digits, letters (A to Z taken as a to z) and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_KEPT).split()


def build_index(docs: DataFrame) -> DataFrame:
    """The index of doc_id and text, one row per segment. Null texts have no words; every row keeps its place."""

    def segment(doc_ids: list, lengths: list[int], numbers: dict[bytes, int], tokens: list[int]) -> pd.DataFrame:
        ids = np.array(tokens, np.int64)
        positions = np.argsort(ids, kind="stable").astype("<i4")
        ends = np.cumsum(np.bincount(ids, minlength=len(numbers))).astype("<i4")
        return pd.DataFrame([(uuid.uuid4().hex, doc_ids, lengths, b" ".join(numbers), ends.tobytes(), positions.tobytes())],
                            columns=["segment", "doc_ids", "n_words", "terms", "list_ends", "positions"])

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, lengths, numbers, tokens = [], [], {}, []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text)
                tokens += [numbers.setdefault(word, len(numbers)) for word in found]
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(found))
                if len(tokens) >= SEGMENT_WORDS:
                    yield segment(doc_ids, lengths, numbers, tokens)
                    doc_ids, lengths, numbers, tokens = [], [], {}, []
        if doc_ids:
            yield segment(doc_ids, lengths, numbers, tokens)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(indexed, _SEGMENT)


def phrase_starts(lists: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Where a phrase starts, given its terms' ascending positions in the order of the phrase.

    With ``slop`` each term may stand that many places before or after its own.
    """
    rarest = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[rarest[0]] - rarest[0]
    if slop:
        starts = np.unique(starts[:, None] + np.arange(-slop, slop + 1))
    for k in rarest[1:]:
        if not len(starts):
            break
        at = np.searchsorted(lists[k], starts + k - slop)
        starts = starts[(at < len(lists[k])) & (lists[k][np.minimum(at, len(lists[k]) - 1)] <= starts + k + slop)]
    return starts


def find_phrases(index: DataFrame, phrases: list[tuple[int, list[bytes]]], slop: int = 0) -> DataFrame:
    """Matches of (item, words) pairs: segment, place of the document in it, item_id, first and last word (exclusive)."""
    known = {word for _, phrase in phrases for word in phrase}

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, lengths, terms, ends, positions in zip(*(batch[c] for c in ("segment", "n_words", "terms", "list_ends", "positions"))):
                ends, positions = np.frombuffer(ends, "<i4"), np.frombuffer(positions, "<i4").astype(np.int64)
                places = {word: positions[ends[k - 1] if k else 0 : ends[k]] for k, word in enumerate(terms.split(b" ")) if word in known}
                doc_ends = np.cumsum(lengths)
                out = []
                for item, phrase in phrases:
                    if all(word in places for word in phrase):
                        starts = phrase_starts([places[word] for word in phrase], slop)
                        starts = starts[(starts >= 0) & (starts < (doc_ends[-1] if len(doc_ends) else 0))]
                        docs = np.searchsorted(doc_ends, starts, side="right")
                        inside = starts + len(phrase) <= doc_ends[docs]
                        first = starts - (doc_ends[docs] - np.asarray(lengths)[docs])
                        out += [(name, int(d), item, int(a), int(a) + len(phrase)) for d, a in zip(docs[inside], first[inside])]
                yield pd.DataFrame(out, columns=["segment", "doc", "item_id", "first", "last"])

    return index.mapInPandas(searched, "segment string, doc int, item_id long, first long, last long")


def windows(text: str | None, size: int = WINDOW_WORDS) -> list[list[bytes]]:
    """All runs of ``size`` words of a text; a shorter, non-empty text is one."""
    found = words(text)
    return [found[k : k + size] for k in range(max(1, len(found) - size + 1))] if found else []


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How many of each document's words stand in a window of ``size`` words that a benchmark item has too.

    Takes doc_id and text of ``docs`` and item_id and text of ``benchmark``
    and returns one row per document: doc_id, n_words, n_hit, item_ids (the
    items found, ascending as strings) and contaminated (a twentieth of the
    words or more are hit).  Null and empty texts have no words and no hits;
    rows with the same item_id count as one item; items without an id are ignored.
    """
    index = saved(build_index(docs))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null")
    passes = -(-benchmark.count() // ITEMS_AT_ONCE) or 1
    lot = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for k in range(passes):
        items = benchmark.where(lot == k).toPandas()
        phrases = [(int(item), phrase) for item, text in zip(items["item_id"], items["text"]) for phrase in windows(text, size)]
        part = find_phrases(index, phrases)
        found = part if found is None else found.unionAll(part)
    # Words hit: the length of the union of the matches, taken in order.
    union = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "last"))), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.struct((done["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], done["end"]))).cast("long").alias("n"),
                                    F.greatest(done["end"], span["last"]).alias("end")), lambda done: done["n"])
    hits = found.groupBy("segment", "doc").agg(union.alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "row")).select("segment", "doc", "row.*")
    return (rows.join(hits, ["segment", "doc"], "left")
            .select(F.col("doc_ids").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
