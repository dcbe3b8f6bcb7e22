"""Tokenizers in the JSON format of the tokenizers library, applied to arrays inside tasks."""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from greenbar.llm.arrays import (
    ArrayCache,
    split_texts,
    slice_by_bytes,
    get_utf8_buffers,
)

# The library keeps about a hundred bytes per token, so it is given little text at a time.
_ENCODE_BYTES = 64 << 10
_WHITE_SPACE_TEST = " It's  12 o'clock,\n\nDr. Müller\t- isn't it ?\x0b(yes)\x0c\r\nno "

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# The endings that the byte-level pre-tokenizer takes together with an apostrophe before them.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A byte-level vocabulary writes the bytes that do not print as the characters from U+0100 on.
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[np.r_[:0x21, 0x7F:0xA1, 0xAD]] = np.arange(0x100, 0x144)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer that neither truncates nor pads."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoding]:
    """Encode texts without added tokens, on the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for part in slice_by_bytes(texts, _ENCODE_BYTES):
        yield from tokenizer.encode_batch_fast(
            texts[part].to_pylist(), add_special_tokens=False
        )


def count_pieces(tokenizer: Tokenizer, pre_tokens: pa.Array) -> np.ndarray:
    """Count the pieces of byte-level pre-tokens. They go straight to the library's merge model."""
    data, offsets = get_utf8_buffers(pre_tokens)
    letters = _BYTE_LETTERS[data].tobytes().decode("utf-16-le")
    merge = tokenizer.model.tokenize
    counts = (
        len(merge(letters[start:stop])) for start, stop in pairwise(offsets.tolist())
    )
    return np.fromiter(counts, np.int32, len(pre_tokens))


class TextEncoder:
    """Gives the ids of texts. If the tokenizer drops white space, each word is encoded once."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        self._words = ArrayCache(self._encode_each)
        test = pa.array([_WHITE_SPACE_TEST])
        self._drops_white_space = self._by_words(test).equals(self._encode_each(test))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of each whole text; a null text has none."""
        texts = texts.fill_null("").cast(pa.string())
        return (
            self._by_words(texts)
            if self._drops_white_space
            else self._encode_each(texts)
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        return self._words.joined(pc.ascii_split_whitespace(texts))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = (encoding.ids for encoding in encode_texts(self._tokenizer, texts))
        return pa.array(ids, pa.list_(pa.int32()))


class PreTokenizer:
    """Splits texts as the standard byte-level pre-tokenizer does; no merge crosses such a cut.

    Whether a character is a letter, a number or white space is asked of the library, once for
    each, so the two agree whatever version of Unicode it follows.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        setup = json.loads(tokenizer.to_str())
        split = setup["pre_tokenizer"] or {}
        added = setup["added_tokens"]
        is_standard = split.get("use_regex") and not split.get("add_prefix_space")
        strips = any(
            token[rule]
            for token in added
            for rule in ("lstrip", "rstrip", "single_word")
        )
        if setup["normalizer"] or not is_standard or strips:
            raise ValueError(
                "Only byte-level tokenizers with the standard split are supported"
            )
        specials = sorted((token["content"] for token in added), key=len, reverse=True)
        self._special_pattern = "|".join(map(re.escape, specials)) or r"[^\s\S]"
        self._library = tokenizer.pre_tokenizer
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's pre-tokens, and how many special tokens stood between them."""
        parts = pc.split_pattern_regex(texts.fill_null(""), self._special_pattern)
        split = self._split_plain(parts.flatten())
        pre_tokens = pa.ListArray.from_arrays(
            split.offsets.take(parts.offsets), split.values
        )
        return pre_tokens, parts.value_lengths().to_numpy() - 1

    def _split_plain(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_utf8_buffers(texts)
        places = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        characters = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        kind = self._kind_of(characters)
        opens_text = np.zeros(len(places), bool)
        opens_text[np.searchsorted(places, offsets)] = True

        # Runs of one kind stay together, except that the last white space before another run
        # leaves its own: a blank joins that run, and anything else stands alone.
        is_cut = opens_text.copy()
        is_space = kind == _SPACE
        is_cut[1:-1] |= (kind[1:] != kind[:-1]) & (characters[:-1] != ord(" "))
        is_cut[:-2] |= is_space[:-1] & ~is_space[1:] & ~opens_text[1:-1]

        apostrophes = np.flatnonzero(is_cut[:-1] & (characters == ord("'")))
        for ending in _CONTRACTIONS:
            at = apostrophes
            for distance, letter in enumerate(ending, 1):
                at = at[~opens_text[at + distance]]
                at = at[characters[at + distance] == ord(letter)]
            is_cut[at + 1], is_cut[at + 1 + len(ending)] = False, True
        return split_texts(data, offsets, places[is_cut])

    def _kind_of(self, characters: np.ndarray) -> np.ndarray:
        kinds = self._kinds[characters]
        if kinds.all():
            return kinds
        for code in np.unique(characters[kinds == _UNKNOWN]):
            stays_with = (
                kind
                for kind, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
                if len(self._library.pre_tokenize_str(example + chr(code))) == 1
            )
            self._kinds[code] = next(stays_with, _SPACE)
        return self._kinds[characters]
