"""Byte-level BPE through a sentencepiece model built from a rank file.

A rank file lists byte sequences with their merge ranks.  Each byte is mapped to
a printable character, so every sequence becomes a sentencepiece piece scored by
its negative rank: sentencepiece merges the best-scored pair first, which is the
lowest rank.  The model is serialised here, without training, and normalises
nothing.  Texts are cut by the vocabulary's split pattern and each match is
encoded on its own; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.scratch import read_table
from carepath.llm.words import text_slices

#: How the vocabulary's authors cut a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
KNOWN_MATCHES = 200_000
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else from U+0100 on."""
    others = iter(range(256, 512))
    return [chr(b) if b in _PRINTABLE else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and ranks of a file with a base64 sequence and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: text or message, float, or small integer."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    found = bytearray()
    while value > 127:
        found.append(value & 127 | 128)
        value >>= 7
    return bytes([*found, value])


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Serialised sentencepiece BPE model whose piece ids are the ranks' order.

    An unknown piece, which sentencepiece asks for, comes last.  Every single
    byte has to be in ``ranks``.
    """
    characters = byte_characters()
    ordered = sorted(ranks, key=ranks.get)
    pieces = [_field(1, _field(1, "".join(characters[b] for b in word).encode())
                     + _field(2, float(-place)) + _field(3, 1)) for place, word in enumerate(ordered)]
    unknown = _field(1, _field(1, "unknown".encode()) + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(40, len(ordered))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class ByteBpe(dict):
    """Encoder and decoder for one vocabulary; as a dict, it keeps ids of recent matches."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.ordered = sorted(ranks.values())
        self.sequences = {rank: word for word, rank in ranks.items()}
        self.texts = {rank: str(rank) for rank in self.ordered}
        self.characters = dict(enumerate(byte_characters()))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, match: str) -> tuple[int, ...]:
        word = match.encode()
        whole = self.ranks.get(word)
        if whole is not None:
            ids = (whole,)
        else:
            places = self.pieces.encode(word.decode("latin-1").translate(self.characters))
            ids = tuple(self.ordered[k] for k in places)
        if len(word) < 100:
            if len(self) >= KNOWN_MATCHES:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.sequences.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(ranks: tuple[tuple[bytes, int], ...]) -> ByteBpe:
    return ByteBpe(dict(ranks))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return (doc_id, ids array<int>, exact) of whole texts; a null text has no ids.

    ``exact`` says that decoding the ids gives the text again.
    """
    table = tuple(ranks.items())

    def encode(batches):
        coder = _coder(table)
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                texts = [t.as_py() or "" for t in batch.column(1).slice(start, stop - start)]
                ids = [coder.encode(text) for text in texts]
                exact = [coder.decode(own) == text.encode() for own, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start),
                     pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                    names=["doc_id", "ids", "exact"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, exact boolean"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return (doc_id, text) from (doc_id, ids); null ids give an empty text."""
    table = tuple(ranks.items())

    def decode(batches):
        coder = _coder(table)
        for batch in batches:
            texts = [coder.decode(ids.as_py() or []).decode("utf-8", "replace")
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode whole texts: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The first digest is of the decimal ids joined by spaces, the second of the
    decoded bytes, so that two systems' results can be compared without the ids.
    """
    table = tuple(ranks.items())

    def digest(batches):
        coder = _coder(table)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                written = " ".join(map(coder.texts.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(),
                             hashlib.sha256(coder.decode(ids)).hexdigest()))
            counts, first, second = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.string()),
                 pa.array(second, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def vocabulary_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte vocabulary in a folder, by default the one in TOKENIZER_DIR."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                   "byte_bpe_50k.tiktoken"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents``."""
    return round_trip_digests(read_table(spark, folder, "documents"), vocabulary_ranks())
