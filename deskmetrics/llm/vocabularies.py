"""Public tokenizers as functions from a text to its ids, read from the folder that holds their files."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken's pattern gives up on a run of a million white-space characters.
_LONG = 500_000
_LONG_RUN = re.compile(rf"\s{{{_LONG}}}")
#: So many words of up to so many characters keep their ids for the next text.
_KNOWN_WORDS, _KNOWN_LENGTH = 500_000, 40
_MARKS = tuple(".,;:!?")


def _byte_ranks(folder: str) -> dict[bytes, int]:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def byte_encoder(folder: str, special: bool = True) -> Callable[[str], list[int]]:
    """Ids of the byte-level vocabulary. With ``special``, ``<|endoftext|>`` in a text is that one id, else plain text."""
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=_byte_ranks(folder), special_tokens={"<|endoftext|>": 50256})
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = not special

    def ids(text: str) -> list[int]:
        if len(text) >= _LONG and _LONG_RUN.search(text):
            return plain.encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)

    return ids


def byte_tokens(folder: str) -> list[bytes]:
    """The bytes of each id of the byte-level vocabulary."""
    ranks = _byte_ranks(folder)
    return [*sorted(ranks, key=ranks.get), b"<|endoftext|>"]


class _WordIds(dict):
    """The ids of a word as bytes, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.normalize, self.split, self.merge = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in _MARKS and word[-2:-1].isalpha():
            # A mark after a letter is a token of its own.
            ids = self[word[:-1]] + self[word[-1]]
        elif "<|" in word:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            # The tokenizer's own steps one by one take half the time of encode().
            plain = word.isascii() and word.isalpha()
            parts = [word.lower()] if plain else [part for part, _ in self.split(self.normalize(word))]
            ids = np.array([token.id for part in parts for token in self.merge(part)], "<u4").tobytes()
        if len(word) <= _KNOWN_LENGTH:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Ids of the lower-case word vocabulary.

    No token of it reaches across white space, so a text's ids are those of
    its words, and a frequent word is encoded once.
    """
    known = _WordIds(Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json")))

    def ids(text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))), "<u4")

    return ids


@lru_cache(maxsize=1)
def piece_model(folder: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def piece_tokens(folder: str) -> list[bytes]:
    """The bytes of each id of the piece vocabulary, with its mark for a space as a space."""
    model = piece_model(folder)
    return [bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
            for k in range(model.get_piece_size())]
