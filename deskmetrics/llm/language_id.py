"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1.  A trigram is the product of
its letters' vectors, each rotated by its place; a text is the sum of its
trigrams; a language is the sum of its texts.  A text gets the language whose
vector makes the smallest angle with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.common import bounded_sample

DIMENSIONS = 1024
#: Languages are learned from about so many texts.
TRAINING_TEXTS = 20_000
UNKNOWN = "und"
#: Letters share 255 vectors; 0 stands for everything between words.
_SLOTS = 256
_TRIGRAMS_AT_ONCE = 8192


@lru_cache(maxsize=1)
def _slots() -> np.ndarray:
    """The vector number of every code point."""
    points = np.arange(sys.maxunicode + 1)
    letter = np.fromiter((chr(x).isalpha() for x in points), bool, len(points))
    return np.where(letter, 1 + points % (_SLOTS - 1), 0).astype(np.uint32)


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, ...]:
    """The letters' vectors as they are, rotated once, and rotated twice."""
    vectors = np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (_SLOTS, DIMENSIONS))
    return tuple(np.roll(vectors, k, axis=1) for k in range(3))


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector of a text; none if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    slots = _slots()[points]
    slots = np.concatenate([[0], slots[(slots > 0) | np.append(slots[1:] > 0, False)], [0]]).astype(np.uint32)
    if not slots.any():
        return None
    codes, counts = np.unique(slots[:-2] << 16 | slots[1:-1] << 8 | slots[2:], return_counts=True)
    plain, once, twice = _letters()
    total = np.zeros(DIMENSIONS, np.float32)
    for k in range(0, len(codes), _TRIGRAMS_AT_ONCE):
        part = codes[k : k + _TRIGRAMS_AT_ONCE]
        bound = twice[part >> 16] * once[part >> 8 & 255] * plain[part & 255]
        total += counts[k : k + _TRIGRAMS_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
    size = float(np.linalg.norm(total))
    return total / size if size else None


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """The unit vector of every value of ``lang``, from about ``texts`` rows of doc_id, text and lang."""

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (vector := text_vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(DIMENSIONS), "value": total})

    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    rows = (bounded_sample(usable, "doc_id", texts).mapInPandas(bundled, "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas())
    out = {}
    for lang, part in rows.groupby("lang"):
        vector = part.sort_values("dimension")["value"].to_numpy(np.float32)
        out[str(lang)] = vector / max(float(np.linalg.norm(vector)), 1e-9)
    return out


def language(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """A struct of lang_pred and score (the cosine, 0 to 1) for each text.

    A null text, one without a letter, and every text if no language was
    learned are ``und`` with a score of 0.  Of equally near languages the
    alphabetically first wins.
    """
    names = sorted(languages)
    matrix = np.array([languages[x] for x in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            vector = text_vector(text) if names else None
            if vector is None:
                rows.append((UNKNOWN, 0.0))
            else:
                cosines = matrix @ vector
                rows.append((names[int(cosines.argmax())], float(np.clip(cosines.max(), 0, 1))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return nearest(text)
