"""Token ids in binary files with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents one after another, as 16-bit
integers if the vocabulary allows and 32-bit ones if not.  After them come the
documents' ids and boundaries as Elias-Fano codes, then a footer with the
positions of these parts.  Any document is found without reading the others.

Documents are sorted by id across files.  Each task writes a file of its own to
shared storage under a fresh name and reports it; files of tasks that were lost
and run again are in no report, so nobody reads them.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm.elias_fano import EliasFano
from carepath.llm.scratch import read_table, saved, shared_folder
from carepath.llm.words import Words, split_words, sums_by_row, text_slices

MAGIC = b"TOKENEF1"
_FOOTER = "<QQQB8s"
READ_DOCUMENTS = 4096
READ_TOKENS = 1 << 21


class WordEncoder:
    """Encode texts word by word, keeping the ids of words in a table of fixed size.

    This equals encoding whole texts for tokenizers that ignore case, drop white
    space and join neither what it separates nor letters and punctuation.
    """

    def __init__(self, definition: str, end_id: int, slots: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.keys = np.zeros(slots, np.uint64)
        self.places, self.sizes = np.zeros(slots, np.int64), np.zeros(slots, np.int32)
        #: Ids of the words in the table, after the end id.
        self.ids = np.array([end_id], self.kind)

    def _drop_unused(self) -> None:
        """Keep only ids of words that are still in the table."""
        used = np.flatnonzero(self.sizes)
        sizes = self.sizes[used]
        self.ids = np.append(self.ids[:1], self.ids[_ranges(self.places[used], sizes)])
        self.places[used] = 1 + np.cumsum(sizes) - sizes

    def _learn(self, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words; returns where their ids start, and how many they are."""
        data = words.data.tobytes()
        texts = [data[a:b].lower().decode() for a, b in zip(words.starts[at], words.ends[at])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        places = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), self.kind, sizes.sum()))
        return places, sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some texts in a row, each with the end id, and how many each text has."""
        for start, stop in text_slices(texts):
            words = split_words(texts.slice(start, stop - start), fold_case=True)
            if len(self.ids) > 4 * len(self.keys):
                self._drop_unused()
            slots = (words.hashes % np.uint64(len(self.keys))).astype(np.int64)
            places, sizes = self.places[slots], self.sizes[slots].astype(np.int64)
            missing = np.flatnonzero(self.keys[slots] != words.hashes)
            if len(missing):
                new, first, where = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
                at = missing[first]
                new_places, new_sizes = self._learn(words, at)
                places[missing], sizes[missing] = new_places[where], new_sizes[where]
                self.keys[slots[at]], self.places[slots[at]], self.sizes[slots[at]] = new, new_places, new_sizes
            ends = words.first[1:]
            counts = sums_by_row(sizes, words.first) + 1
            yield self.ids[_ranges(np.insert(places, ends, 0), np.insert(sizes, ends, 1))], counts


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of ranges in a row, given where each starts and its size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=2)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    return WordEncoder(definition, end_id)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str,
                      end_id: int) -> DataFrame:
    """Encode whole texts in ascending order of doc_id and write them under ``folder``.

    ``tokenizer`` is the JSON definition.  Null texts are empty, documents
    without an id are left out, and documents that share an id follow each other
    by text.  Returns one row per file: path, first_doc, n_docs, n_tokens.
    """
    files, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    files.create_dir(root, recursive=True)

    def write(batches):
        encoder, path = _encoder(tokenizer, end_id), f"{root}/{uuid.uuid4().hex}.tokens"
        docs, sizes = [], []
        with files.open_output_stream(path) as out:
            for batch in batches:
                docs.append(batch.column(0).to_numpy())
                for ids, counts in encoder.encode(batch.column(1)):
                    out.write(ids)
                    sizes.append(counts)
            width = np.dtype(encoder.kind).itemsize
            ends = np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64)
            names = np.concatenate(docs) if docs else np.empty(0, np.int64)
            parts = [EliasFano.of(names).to_bytes(), EliasFano.of(ends).to_bytes()]
            out.write(b"".join(parts))
            out.write(struct.pack(_FOOTER, int(ends[-1]), *map(len, parts), width, MAGIC))
        if len(names):
            yield pa.RecordBatch.from_pylist([{"path": path, "first_doc": int(names[0]),
                                               "n_docs": len(names), "n_tokens": int(ends[-1])}])

    return saved(documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
                 .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                 .mapInArrow(write, "path string, first_doc long, n_docs long, n_tokens long"),
                 "token-files")


class TokenFile:
    """Reads documents of one file; ``source`` is an open random-access file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tokens, names, bounds, width, magic = struct.unpack(
            _FOOTER, source.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.kind = np.dtype(f"<u{width}")
        self.doc_ids = EliasFano.from_bytes(source.read_at(names, tokens * width))
        self.bounds = EliasFano.from_bytes(source.read_at(bounds, tokens * width + names))

    def document(self, place: int) -> np.ndarray:
        """Ids of the document at a place."""
        return self._ids(self.bounds[place], self.bounds[place + 1])

    def _ids(self, start: int, end: int) -> np.ndarray:
        width = self.kind.itemsize
        return np.frombuffer(self.source.read_at((end - start) * width, start * width), self.kind)

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of all documents in order.

        Names and boundaries stay coded, and are selected for some documents at a time;
        ids are read a few megabytes at a time.
        """
        for first in range(0, len(self.doc_ids), READ_DOCUMENTS):
            last = min(first + READ_DOCUMENTS, len(self.doc_ids))
            names, bounds = self.doc_ids.select(first, last), self.bounds.select(first, last + 1)
            k = 0
            while k < len(names):
                stop = max(k + 1, int(np.searchsorted(bounds, bounds[k] + READ_TOKENS, "right")) - 1)
                ids = self._ids(int(bounds[k]), int(bounds[stop]))
                for name, start, end in zip(names[k:stop], bounds[k:stop], bounds[k + 1:stop + 1]):
                    yield int(name), int(start), ids[start - bounds[k]:end - bounds[k]]
                k = stop


def read_token_files(written: DataFrame, folder: str) -> DataFrame:
    """Read files back: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, in all files.  The
    checksum is of the ids as little-endian 32-bit integers.
    """
    files, _ = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as source:
                    rows = [(doc, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4")))
                            for doc, start, ids in TokenFile(source).documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return (placed.select("path", "before").repartition(max(1, written.count()), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to files and report each document as read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        definition = source.read()
    target = shared_folder(spark, "tokens")
    written = write_token_files(read_table(spark, folder, "documents"), definition,
                                target, end_id=1)
    return read_token_files(written, target)
