"""Document fingerprints that are sums: equal for the same paragraphs in any order, and cheap to update.

Every paragraph hashes to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors.  Adding or deleting a paragraph adds or subtracts
its vector.  The first lanes (modulo 2**64) decide equality; the others
(modulo 2**32) count the paragraph's distinct three-word sequences with random
signs, so the angle between two fingerprints tells how much text they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.hashing import mixed, sequence_hashes, word_hashes_by_line

IDENTITY_LANES, LIKENESS_LANES = 4, 256
SEQUENCE_WORDS = 3
ROWS_AT_ONCE = 1000
_LEAST = -(2**63)


class Fingerprint(NamedTuple):
    identity: np.ndarray
    counts: np.ndarray

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity + other.identity, self.counts + other.counts)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity - other.identity, self.counts - other.counts)

    def text(self) -> str:
        return base64.b64encode(self.identity.tobytes() + self.counts.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, about 0 for texts without a common sequence of words."""
        if np.array_equal(self.identity, other.identity):
            return 1.0
        a, b = (x.counts.view(np.int32).astype(np.float64) for x in (self, other))
        size = np.sqrt((a @ a) * (b @ b))
        return float(np.clip(a @ b / size, 0, 1)) if size else 0.0


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a text whose paragraphs are its lines. Null counts as empty, which is one empty line."""
    digests = b"".join(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=8 * IDENTITY_LANES).digest()
                       for x in (text or "").split("\n"))
    identity = np.frombuffer(digests, np.uint64).reshape(-1, IDENTITY_LANES)
    words, lines = word_hashes_by_line(text or "")
    found = sequence_hashes(words, SEQUENCE_WORDS)
    if len(words) >= SEQUENCE_WORDS:
        own = lines[: len(found)]
        inside = own == lines[SEQUENCE_WORDS - 1 :]
        # Once per line, however often it repeats a sequence.
        _, first = np.unique(found[inside] ^ mixed(own[inside].astype(np.uint64)), return_index=True)
        found = found[inside][first]
    found = mixed(np.concatenate([found[: len(found) * (len(words) >= SEQUENCE_WORDS)], identity[:, 0]]))
    lane, sign = (found % np.uint64(LIKENESS_LANES)).astype(np.int64), (found >> np.uint64(63)).astype(np.int64) * 2 - 1
    counts = np.bincount(lane, sign, LIKENESS_LANES).astype(np.int64).astype(np.uint32)
    return Fingerprint(identity.sum(axis=0, dtype=np.uint64), counts)


def replaced_tail(text: str, start: int, tail: str, whole: Fingerprint) -> Fingerprint:
    """The fingerprint of ``text[:start] + tail``, from that of ``text`` and of the paragraphs that change."""
    line = text.rfind("\n", 0, start) + 1
    return whole - fingerprint(text[line:]) + fingerprint(text[line:start] + tail)


def with_next(docs: DataFrame, lots: int | None = None) -> DataFrame:
    """Rows of doc_id, text and next_text: the text of the row with the next lower doc_id; the highest follows the lowest.

    Nulls in doc_id come last, rows that share a doc_id follow each other by
    text, and null texts count as empty.  The rows are dealt into ranges of
    doc_id that end at existing values; the row at the end of a range is
    also sent to the range above it, whose lowest row it follows.
    """
    spark = docs.sparkSession
    lots = lots or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(_LEAST)))
    shares = [k / lots for k in range(1, lots)]
    found = rows.agg(F.percentile_approx("place", shares or [0.5]).alias("ends"), F.max("place").alias("top")).first()
    ends = np.unique(np.array([*(found["ends"] or []), _LEAST if found["top"] is None else found["top"]], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(place: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, place)
        above = (place.to_numpy() == ends[own]) & (own < len(ends) - 1)
        top = place.to_numpy() == ends[-1]
        # Numbers below 0 stand for rows that only follow another one: -1 in range 0, -2 in range 1, and so on.
        return pd.Series([[k, *([-k - 2] if a else []), *([-1] if t else [])] for k, a, t in zip(own.tolist(), above, top)])

    dealt = (rows.withColumn("range", F.explode(ranges("place")))
             .withColumn("follows", F.col("range") < 0)
             .withColumn("range", F.when(F.col("follows"), -F.col("range") - 1).otherwise(F.col("range"))))

    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        # Two texts a row: small frames keep little of them in memory at once.
        for batch in (batch.iloc[k : k + ROWS_AT_ONCE] for batch in batches for k in range(0, len(batch), ROWS_AT_ONCE)):
            out = []
            for lot, follows, doc_id, text in zip(batch["range"], batch["follows"], batch["doc_id"], batch["text"]):
                if waiting and waiting[0] == lot:
                    out.append((*waiting[1:], text))
                waiting = None if follows else (lot, doc_id, text)
            yield pd.DataFrame(out, columns=["doc_id", "text", "next_text"]).astype({"doc_id": "Int64"})

    return (dealt.repartition("range")
            .sortWithinPartitions("range", "follows", F.desc("place"), "text")
            .select("range", "follows", "doc_id", "text")
            .mapInPandas(followed, "doc_id long, text string, next_text string"))
