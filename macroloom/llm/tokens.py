"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from macroloom.llm.words import TokenizedTexts, to_utf8_bytes, to_python_list

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each cached word takes about 150 bytes.
MAX_CACHED_WORDS = 500_000

# Latin-1 letters followed by ASCII punctuation, excluding apostrophes (contractions) and angle brackets (special tokens).
_PLAIN_WORD_PATTERN = re.compile(
    r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,\-./:;=?@\[\]_{|}~]*)"
)
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + offset
    for offset, byte in enumerate([*range(33), *range(127, 161), 173])
}
_PROBE_TEXT = " Two  Words,\n\n\tÉTÉ à aquí Straße!? don't 2024-25 (x_y) <|endoftext|> 日本語 end. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory, name)


class TextEncoder:
    """Encodes texts without special tokens, using a per-word cache for a several-fold speedup where possible.

    A tokenizer that discards whitespace gives a word the same ids in any context, so each distinct word is encoded
    once. Plain words also bypass the normalizer. A probe text checks that this fast path matches the tokenizer's own
    output; if it doesn't, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self._cached_words = cached_words
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = self._by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed ``TOKEN_ID_DTYPE`` bytes."""
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text) for text in to_python_list(texts)]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        cache_get = self._known.get
        word_ids = pa.array(
            [
                cache_get(word) or self._learn(word)
                for word in to_python_list(words.distinct)
            ],
            pa.large_binary(),
        )
        ids, sizes = to_utf8_bytes(word_ids.take(words.codes))
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(np.append(0, sizes).cumsum()[words.bounds])
        ]

    def _learn(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = self._ids(word)
        elif word == (letters := plain_match[1].lower()):
            byte_level_word = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = array(
                "I", [token.id for token in self._merge(byte_level_word)]
            ).tobytes()
        else:
            ids = b"".join(
                [
                    self._known.get(part) or self._learn(part)
                    for part in (letters, plain_match[2])
                    if part
                ]
            )
        if len(self._known) < self._cached_words:
            self._known[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
