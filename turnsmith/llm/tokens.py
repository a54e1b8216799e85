"""Encode text as little-endian uint32 token ids using a ``tokenizers`` definition file."""

import os
import re
import string
import struct

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 32

# Latin and Cyrillic letters that never expand to multiple letters under normalization.
_LETTER_RUN = re.compile("[A-Za-zÀ-ÖØ-öø-įĴ-ľŁ-ňŊ-žЀ-џ]+")
_LETTERS = "".join(filter(_LETTER_RUN.fullmatch, map(chr, range(0x460))))
_PUNCTUATION = string.punctuation.encode()


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes UTF-8 texts without adding special tokens.

    Some tokenizers lowercase, discard whitespace and split letters from punctuation. Their input can be encoded
    word by word, and caching the ids of each distinct word is several times faster. A probe text checks whether
    this fast path gives the same ids; if not, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordIdCache(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation_samples = [
            f"Word{mark} words{mark}{mark}" for mark in string.punctuation
        ]
        whitespace_sample = " It's  a\ttest,\n\nof 12\r\nways\x0bto\x0cspace \N{COMBINING ACUTE ACCENT}e"
        probe = " ".join(
            [whitespace_sample, _LETTERS, *added_tokens, *punctuation_samples]
        ).encode()
        self._by_word = self._words.of_text(probe) == _encode(self._tokenizer, probe)

    def __call__(self, text: bytes) -> bytes:
        return (
            self._words.of_text(text)
            if self._by_word
            else _encode(self._tokenizer, text)
        )


class _WordIdCache(dict):
    """A bounded cache of token ids per word. Words of plain letters are passed directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda letter: []
        )
        self._spelling = {
            ord(letter): pre_token
            for letter in _LETTERS
            for pre_token, _ in pre_tokenize(letter)
        }

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        if not _LETTER_RUN.fullmatch(letters := stripped.decode(errors="replace")):
            ids = _encode(self._tokenizer, word)
        elif len(stripped) < len(word):
            ids = self[stripped] + self[word[len(stripped) :]]
        elif (lowercased := letters.lower()) != letters:
            ids = self[lowercased.encode()]
        else:
            tokens = self._model.tokenize(
                letters if letters.isascii() else letters.translate(self._spelling)
            )
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, ID_TYPE).tobytes()
