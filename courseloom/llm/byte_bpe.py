"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import re
from pathlib import Path
from string import ascii_letters

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from courseloom.llm.batches import map_texts, cache_per_worker
from courseloom.llm.token_ids import SegmentEncoder

_WHITESPACE_CHARS = " \n"
_PUNCTUATION_CHARS = ".,;:!?"
# Second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


def tokenize(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add a binary ``ids`` column matching the library's encoding of the full ``text``.

    No special tokens are added, and null text yields no ids. Rows are encoded independently, and
    any existing ``ids`` column is replaced. The tokenizer file is read on the driver and broadcast.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, load_encoder, Path(tokenizer_path).read_text("utf-8")
    )
    return docs.withColumn(
        "ids", map_texts("text", lambda texts: get_encoder().encode(texts), "binary")
    )


def load_encoder(definition: str) -> SegmentEncoder:
    """Build an encoder from tokenizer JSON. Texts are segmented only for byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_segment(segment: str) -> list[int]:
        # The pre-tokenizer would not split a single word, so the model can be called directly.
        if not _LATIN_WORD_PATTERN.fullmatch(segment):
            return encode_text(segment)
        symbols = segment.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return [token.id for token in model.tokenize(symbols)]

    if _splits_at_word_boundaries(tokenizer):
        return SegmentEncoder(
            _find_word_boundaries, lambda segments: map(encode_segment, segments)
        )
    return SegmentEncoder(_no_boundaries, lambda texts: map(encode_text, texts))


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits at every position marked by ``_find_word_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(token.content.isalpha() for token in added_tokens)
        and all(
            set(token.content).isdisjoint(_WHITESPACE_CHARS + _PUNCTUATION_CHARS)
            for token in added_tokens
        )
    )


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a new segment starts.

    Boundaries fall before a whitespace run, between a letter and punctuation, and between a single
    newline and a letter.
    """
    whitespace, punctuation, letter = 1, 2, 3
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in [
        (whitespace, _WHITESPACE_CHARS),
        (punctuation, _PUNCTUATION_CHARS),
        (letter, ascii_letters),
    ]:
        class_lookup[list(characters.encode())] = class_id
    classes = class_lookup[data]

    is_boundary = np.zeros(len(data), bool)
    positions = np.flatnonzero(classes[2:] == whitespace) + 2
    prev_bytes = data[positions - 1]
    is_boundary[positions] = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~np.isin(data[positions - 2], _UNICODE_WHITESPACE_BYTES)
    )
    is_boundary[1:] |= (
        is_boundary[:-1] & (data[:-1] == ord("\n")) & (classes[1:] == letter)
    )
    is_boundary[1:] |= (classes[:-1] == letter) & (classes[1:] == punctuation)
    return is_boundary
