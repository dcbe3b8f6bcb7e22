"""Exact encoding and decoding for SentencePiece BPE models.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible:
encoding the pair's text on its own yields the same two pieces. Text is therefore encoded greedily
from left to right, taking the longest piece compatible with the previous one and backtracking when
there is none. Each prefix has only one valid encoding, so failed positions are recorded and never
retried, which keeps the search linear. An Aho-Corasick automaton finds the longest piece at every
position in one pass.

The sentencepiece library only loads the model and normalises the text.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from greenbar.llm.arrays import (
    CACHE_SLICE_BYTES,
    ArrayCache,
    split_texts,
    counts_to_offsets,
    slice_by_bytes,
    get_utf8_buffers,
)
from greenbar.llm.frames import broadcast_model

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_CACHED_PAIRS = 300_000

# On decoding, each byte that is not part of a valid character becomes a replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
_SELF_TEST_TEXT = "  Unmistakably interdependent naïveté,\n\t1024 × 語 reencounters  "


def encode_documents(
    docs: DataFrame, model_path: str, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS or EOS.

    If ``decode`` is set, the ids are also decoded in the same pass into a ``decoded`` column.

    A null or empty text has no tokens. Rows are encoded independently without a shuffle, so null
    and duplicate document ids pass through. Other columns are ignored. Empty input gives empty
    output.
    """
    model = broadcast_model(docs.sparkSession, PieceModel(model_path))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], CACHE_SLICE_BYTES):
                ids = model.value.encode(batch["text"][row_slice])
                decoded = {"decoded": model.value.decode(ids)} if decode else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids} | decoded
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.make_valid_utf8("text"))
    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    return texts.toDF("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``; null ``ids`` decode to an empty string."""
    model = broadcast_model(encoded.sparkSession, PieceModel(model_path))

    def decode(ids: pa.Array) -> pa.Array:
        return model.value.decode(ids)

    return encoded.select("doc_id", F.arrow_udf(decode, "string")("ids").alias("text"))


class PieceModel:
    """Encodes and decodes arrays of texts. Rejects models whose token ids it cannot reproduce."""

    def __init__(self, path: str) -> None:
        self._library = processor = SentencePieceProcessor(model_file=path)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if processor.unk_id() in self._byte_ids:
            raise ValueError(f"{path} has no byte fallback")
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        scores = {
            text: processor.get_score(piece_id) for piece_id, text in pieces.items()
        }
        self._search = _BacktrackingEncoder(pieces, scores)
        self._segments = ArrayCache(self._encode_segments)

        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        for left, right in {
            pair for text in scores for pair in pairwise(text.encode())
        }:
            self._joins[left, right] = True

        surfaces = dict.fromkeys(range(processor.get_piece_size()), b"")
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        surfaces |= {piece_id: text.encode() for piece_id, text in pieces.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._surfaces = pa.array(surfaces.values(), pa.binary())
        self._silent = {
            piece_id for piece_id, surface in surfaces.items() if not surface
        }
        has_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._prefixed = {
            piece_id
            for piece_id, text in pieces.items()
            if has_prefix and text[0] == " "
        }

        if self.encode(pa.array([_SELF_TEST_TEXT]))[0].as_py() != processor.encode(
            _SELF_TEST_TEXT
        ):
            raise ValueError(f"{path} is not a plain model of the merge type")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        A merge cannot span a byte pair that occurs in no piece. Texts are split at all such
        boundaries, and each distinct segment is encoded only once.
        """
        normalised = [self._library.normalize(text or "") for text in texts.to_pylist()]
        data, offsets = get_utf8_buffers(
            pa.array([t.replace(SPACE_MARK, " ") for t in normalised], pa.string())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return self._segments.joined(
            split_texts(data, offsets, np.flatnonzero(is_boundary))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        flat = ids.flatten()
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat)), b""
        )
        piece_ids, texts = flat.to_numpy(), []
        for raw, (start, stop) in zip(joined.to_pylist(), pairwise(offsets)):
            first_id = next(
                (i for i in piece_ids[start:stop] if i not in self._silent), -1
            )
            texts.append(_decode_utf8(raw[1:] if first_id in self._prefixed else raw))
        return pa.array(texts, pa.string())

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        return pa.array(
            map(self._encode_segment, segments.to_pylist()), pa.list_(pa.int32())
        )

    def _encode_segment(self, segment: str) -> list[int]:
        """Encode unknown characters with byte fallback, and the spans between them with BPE."""
        alphabet = self._search.alphabet
        if alphabet.issuperset(segment):
            return self._search.encode(segment)
        ids, start = [], 0
        for pos, character in enumerate(segment):
            if character not in alphabet:
                ids += self._search.encode(segment[start:pos])
                ids += (self._byte_ids[byte] for byte in character.encode())
                start = pos + 1
        return ids + self._search.encode(segment[start:])


class _BacktrackingEncoder:
    """Backtracking BPE encoder for text whose characters are all in the vocabulary."""

    def __init__(self, pieces: dict[int, str], scores: dict[str, float]) -> None:
        self._scores = scores
        self._texts = {
            piece_id: text
            for piece_id, text in pieces.items()
            if self._merge(text) == [text]
        }
        self.alphabet = {text for text in scores if len(text) == 1}
        ids = {text: piece_id for piece_id, text in self._texts.items()}
        # The automaton runs over reversed text, so it reports where pieces start. Each match holds
        # (id, length) pairs for the piece and its in-vocabulary prefixes, longest first.
        self._automaton = ahocorasick.Automaton()
        for text in ids:
            prefixes = tuple(
                (ids[text[:n]], n) for n in range(len(text), 0, -1) if text[:n] in ids
            )
            self._automaton.add_word(text[::-1], prefixes)
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        """Return the BPE token ids of ``text``. Positions are measured in remaining characters."""
        n_remaining = len(text)
        candidates_at = [()] * n_remaining
        for pos, candidates in self._automaton.iter(text[::-1]):
            # The longest match at each position is reported first.
            if not candidates_at[pos]:
                candidates_at[pos] = candidates
        failed_bitset = bytearray(n_remaining // 8 + 1)
        ids: list[int] = []
        while n_remaining:
            for piece_id, length in candidates_at[n_remaining - 1]:
                next_remaining = n_remaining - length
                if failed_bitset[next_remaining >> 3] >> (next_remaining & 7) & 1:
                    continue
                if not ids or self._is_compatible(ids[-1], piece_id):
                    ids.append(piece_id)
                    n_remaining = next_remaining
                    break
            else:
                failed_bitset[n_remaining >> 3] |= 1 << (n_remaining & 7)
                n_remaining += len(self._texts[ids.pop()])
        return ids

    def _is_compatible(self, left: int, right: int) -> bool:
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= MAX_CACHED_PAIRS:
                self._compatible.clear()
            texts = [self._texts[left], self._texts[right]]
            is_compatible = self._compatible[cache_key] = (
                self._merge("".join(texts)) == texts
            )
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost first on ties."""
        parts = list(text)
        get_score = self._scores.get
        neg_inf = float("-inf")
        scores = [get_score(left + right, neg_inf) for left, right in pairwise(parts)]
        while (best_score := max(scores, default=neg_inf)) > neg_inf:
            pos = scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del scores[pos]
            for neighbour in range(max(pos - 1, 0), min(pos + 1, len(scores))):
                scores[neighbour] = get_score(
                    parts[neighbour] + parts[neighbour + 1], neg_inf
                )
        return parts


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
