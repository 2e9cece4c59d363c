"""Finding secrets: fixed patterns, and random strings by character Markov models.

A long token that no pattern covers is a secret if its characters follow each
other as in random strings rather than as in ordinary identifiers.  Both
models are learned from labelled samples; the logarithm of their likelihood
ratio, per character, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.common import bounded_sample

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
KINDS = (*(kind for kind, *_ in PATTERNS), "random")
#: Dots, colons and '@' end a token: web tokens and addresses with a password hold secrets between them.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: E-mail addresses, and host names after // or @ or of three or more parts; a password before '@' is part of neither.
NAME = re.compile(r"""(?:(?<![^\s"'<>()\[\],;])|(?<=mailto:))[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,18}(?![A-Za-z0-9+_=@-]|\.[A-Za-z0-9])
    |(?:(?<=//)|(?<=@))(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,18}(?![A-Za-z0-9+_=@-]|\.[A-Za-z0-9])
    |(?<![A-Za-z0-9+/_=@.-])(?:[a-z0-9-]++\.){2,}[a-z]{2,18}(?![A-Za-z0-9+_=@-]|\.[A-Za-z0-9])""", re.X)
#: Universally unique identifiers look random, but name things rather than open them.
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Tokens are judged from this mean log-likelihood ratio per character on.
THRESHOLD = 0.5
#: Ordinary identifiers are learned from about so many texts, random strings from so many drawn ones per alphabet.
TRAINING_TEXTS, RANDOM_STRINGS = 2_000, 2_000
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
_CODE = np.full(128, 64, np.uint8)
_CODE[[ord(x) for x in _ALPHABETS[2]]] = np.arange(64)
_STATES = 65


def _transitions(tokens: list[str]) -> np.ndarray:
    """How often each character follows each other within the tokens."""
    counts = np.zeros(_STATES * _STATES, np.int64)
    codes = _CODE[np.frombuffer("\n".join(tokens).encode("ascii"), np.uint8)].astype(np.int64)
    if len(codes) > 1:
        ends = np.cumsum([len(x) + 1 for x in tokens])[:-1] - 1
        inside = np.ones(len(codes) - 1, bool)
        inside[ends] = inside[ends - 1] = False
        counts += np.bincount((codes[:-1] * _STATES + codes[1:])[inside], minlength=len(counts))
    return counts


def fit_markov(docs: DataFrame, texts: int = TRAINING_TEXTS) -> np.ndarray:
    """Log-likelihood ratios of character transitions, random strings against the identifiers of about ``texts`` texts.

    Random strings are drawn from the alphabets of keys; strings that a
    pattern finds in the texts count as random too, and all other words as
    ordinary.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            for text in batch["text"]:
                spans = pattern_spans(text)
                sums[0] += _transitions([re.split(r"[:=\"'\x20]+", text[a:b])[-1] for a, _, b in spans if text[a:b].isascii()])
                for a, _, b in reversed(spans):
                    text = f"{text[:a]} {text[b:]}"
                sums[1] += _transitions(_WORD.findall(text))
        kind, place = sums.nonzero()
        yield pd.DataFrame({"kind": kind, "place": place, "n": sums[kind, place]})

    sample = bounded_sample(docs.select("doc_id", "text").where("text is not null"), "doc_id", texts)
    rows = sample.mapInPandas(counted, "kind int, place int, n long").groupBy("kind", "place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, _STATES * _STATES))
    counts[rows["kind"], rows["place"]] = rows["n"]
    draw = np.random.default_rng(11)
    for alphabet in _ALPHABETS:
        counts[0] += _transitions(["".join(draw.choice(list(alphabet), 32)) for _ in range(RANDOM_STRINGS)])
    smooth = counts.reshape(2, _STATES, _STATES) + 0.5
    chances = smooth / smooth.sum(axis=2, keepdims=True)
    return np.log(chances[0] / chances[1])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the fixed patterns find, in order."""
    return sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS)
                  for m in (pattern.finditer(text) if k < 2 else re.finditer(r"[0-9a-f]{16,}", text))
                  if len(m[group]) >= least)


def tokens(text: str) -> Iterator[re.Match[str]]:
    """The strings that may be random, outside of e-mail addresses and host names; UUIDs are left out."""
    found = TOKEN.finditer(NAME.sub(lambda m: " " * len(m[0]), text) if TOKEN.search(text) else "")
    return (m for m in found if not UUID.fullmatch(m[0]))


def secret_spans(text: str, ratios: np.ndarray) -> list[tuple[int, int, int]]:
    """Pattern spans, and those of random tokens that touch none of them."""
    spans = pattern_spans(text)
    more = []
    for m in tokens(text):
        codes = _CODE[np.frombuffer(m[0].encode("ascii"), np.uint8)]
        if ratios[codes[:-1], codes[1:]].mean() >= THRESHOLD and not any(a < m.end() and m.start() < b for a, _, b in spans):
            more.append((m.start(), len(PATTERNS), m.end()))
    return sorted(spans + more)


def secrets(text: Column, ratios: np.ndarray) -> Column:
    """An array of (start, kind, end) for each text, in code points, end exclusive. Null counts as empty."""

    @F.pandas_udf("array<struct<start: long, kind: string, end: long>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in secret_spans(text or "", ratios)]
                          for text in texts], index=texts.index, dtype=object)

    return found(text)


def redacted(text: Column, ratios: np.ndarray, mark: str = "[redacted]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones by one. Null stays null."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            end, parts = 0, []
            for a, _, b in secret_spans(text or "", ratios):
                if a >= end:
                    parts += [text[end:a], mark]
                end = max(end, b)
            out.append("".join([*parts, text[end:]]) if parts else text)
        return pd.Series(out, index=texts.index, dtype=object)

    return cleaned(text)
