"""Remove passages that already occur in an earlier document.

A window is a fixed number of consecutive words.  Every word that is covered by
a window which also occurs in a document with a smaller id goes; windows are
judged on the input.

Comparing all documents with an index of all others would grow with the square
of the corpus, so the work is dealt out by anchors.  A window's anchor is the
smallest hash among its runs of four words: equal windows have equal anchors.

1. Anchors that occur in one document only can't belong to a repeated window.
2. The stretches of text around the other anchors go to shards by anchor.  Each
   shard builds an FM-index of its distinct stretches and streams their windows
   through it; the smallest document among a window's occurrences decides.
   Further copies of a whole stretch need no search.
   A line that many documents share in different surroundings would make one
   index grow with the corpus.  Where the stretches around an anchor have more
   words than a shard takes, their windows are joined by a hash of all their words
   instead, and the smallest document with equal hashes decides.
3. Found windows go back to their documents.

Words are runs of characters other than ASCII white space, and case matters.
Null texts have no words.  Rows that repeat an id count as one document, whose text
is the smallest one; rows without an id are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.fm_index import FmIndex
from carepath.llm.scratch import one_row_per_id, read_table, saved
from carepath.llm.words import Words, split_words, text_slices, word_grams

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
SHARD_WORDS = 300_000


def window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor of every window, and the index of the window's first word."""
    grams, at = word_grams(words, ANCHOR_WORDS)
    span = size - ANCHOR_WORDS + 1
    if len(grams) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = grams[:len(grams) - span + 1].copy()
    for k in range(1, span):
        np.minimum(least, grams[k:k + len(least)], out=least)
    inside = at[span - 1:] - at[:len(least)] == span - 1
    same_text = words.rows[at[span - 1:]] == words.rows[at[:len(least)]]
    return least[inside & same_text].view(np.int64), at[:len(least)][inside & same_text]


def _anchors(size: int):
    """Each document's anchors, and how many words an index of the text around them takes."""

    def find(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, stop in text_slices(batch.column(1)):
                words = split_words(batch.column(1).slice(start, stop - start))
                anchors, at = window_anchors(words, size)
                rows = words.rows[at]
                new = np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
                pairs, where = np.unique(np.column_stack([rows[new], anchors[new]]), axis=0,
                                         return_inverse=True)
                taken = np.diff(np.append(np.flatnonzero(new), len(rows))) + size
                taken = np.bincount(where.ravel(), taken, len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 1]), pa.array(ids[start + pairs[:, 0]]), pa.array(taken)],
                    names=["anchor", "doc_id", "words"])

    return find


def _stretches(size: int):
    """Text around each repeated anchor: anchor, stretch, doc_id, start (its first word)."""

    def cut(batches):
        for batch in batches:
            for start, words, anchors, at, wanted in _anchored(batch, size):
                rows = words.rows[at]
                heads = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1])
                                                 | (rows[1:] != rows[:-1]))[:len(rows)])
                tails = np.append(heads[1:], len(rows)) - 1
                keep = wanted[heads]
                heads, tails = heads[keep], tails[keep]
                data = words.data.tobytes()
                texts = [b" ".join(data[a:b].split()) for a, b in
                         zip(words.starts[at[heads]], words.ends[at[tails] + size - 1])]
                owners = rows[heads]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[heads]), pa.array(texts, pa.binary()).cast(pa.string()),
                     batch.column(0).take(pa.array(owners + start)),
                     pa.array((at[heads] - words.first[owners]).astype(np.int32))],
                    names=["anchor", "stretch", "doc_id", "start"])

    return cut


def _windows(size: int):
    """Hash of every window around the given anchors: window, doc_id, start (its first word)."""

    def cut(batches):
        for batch in batches:
            for start, words, _, at, wanted in _anchored(batch, size):
                owners = words.rows[at][wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word_grams(words, size)[0][wanted].view(np.int64)),
                     batch.column(0).take(pa.array(owners + start)),
                     pa.array((at[wanted] - words.first[owners]).astype(np.int32))],
                    names=["window", "doc_id", "start"])

    return cut


def _anchored(batch: pa.RecordBatch, size: int):
    """Slices of (doc_id, text, anchors) with their windows, and which of these have a listed anchor."""
    for start, stop in text_slices(batch.column(1), 1 << 18):
        words = split_words(batch.column(1).slice(start, stop - start))
        anchors, at = window_anchors(words, size)
        wanted = np.zeros(len(at), bool)
        cuts = np.searchsorted(words.rows[at], np.arange(stop - start + 1))
        for row in range(stop - start):
            own = slice(cuts[row], cuts[row + 1])
            wanted[own] = np.isin(anchors[own], batch.column(2)[start + row].values.to_numpy())
        yield start, words, anchors, at, wanted


def earlier_windows(stretches: list[str], docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of distinct stretches: its stretch, and whether a smaller document has it.

    Only the parts of stretches that hold a window seen twice go into the index.
    """
    words = split_words(pa.array(stretches, pa.large_string()))
    grams, at = word_grams(words, size)
    _, kinds, counts = np.unique(grams, return_inverse=True, return_counts=True)
    again, earlier = np.flatnonzero(counts[kinds] > 1), np.zeros(len(at), bool)
    if len(again):
        total = len(words.hashes)
        edges = np.bincount(at[again], minlength=total + 1) - np.bincount(at[again] + size, minlength=total + 1)
        part = np.flatnonzero(np.cumsum(edges)[:total])
        rows = words.rows[part]
        ends = np.flatnonzero(np.append((np.diff(part) > 1) | (np.diff(rows) > 0), True)) + 1
        _, symbols = np.unique(words.hashes[part], return_inverse=True)
        index = FmIndex(np.insert(symbols + 1, ends, 0), size)
        holders = np.append(np.insert(docs[rows], ends, docs[rows[ends - 1]])[index.order],
                            np.iinfo(np.int64).max)
        starts = np.searchsorted(part, at[again])
        low, high = index.search((symbols + 1)[starts[:, None] + np.arange(size)])
        least = np.minimum.reduceat(holders, np.column_stack([low, high]).ravel())[::2]
        earlier[again] = least < docs[words.rows[at[again]]]
    return words.rows[at], earlier


class _Shard:
    """Collects stretches, sorted by anchor, text and document, and finds repeated windows."""

    def __init__(self, size: int):
        self.size = size
        self.clear()

    def clear(self) -> None:
        self.stretches, self.docs, self.places, self.words, self.last = [], [], [], 0, None

    def add(self, anchor: int, stretch: str, doc: int, start: int) -> tuple[int, int, int] | None:
        """Note a stretch; a copy of one in a smaller document is a find of its own."""
        if self.last != (anchor, stretch):
            self.last = (anchor, stretch)
            self.stretches.append(stretch)
            self.docs.append(doc)
            self.words += stretch.count(" ") + 2
        elif doc != self.docs[-1]:
            return doc, start, start + stretch.count(" ") + 1
        self.places.append((len(self.docs) - 1, start))
        return None

    def finds(self) -> list[tuple[int, int, int]]:
        """(doc_id, first word, end) of the noted stretches' repeated windows."""
        if not self.stretches:
            return []
        rows, earlier = earlier_windows(self.stretches, np.array(self.docs, np.int64), self.size)
        first = np.searchsorted(rows, np.arange(len(self.docs) + 1))
        found = []
        sums = np.concatenate([[0], np.cumsum(earlier)])
        for k, start in self.places:
            if sums[first[k + 1]] > sums[first[k]]:
                hits = np.flatnonzero(earlier[first[k]:first[k + 1]])
                for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
                    found.append((self.docs[k], start + int(run[0]), start + int(run[-1]) + self.size))
        return found


def _search(size: int):
    def batch_of(found):
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
            names=["doc_id", "first", "end"])

    def search(batches):
        shard, last = _Shard(size), None
        for batch in batches:
            found = []
            for anchor, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and shard.words > SHARD_WORDS:
                    found += shard.finds()
                    shard.clear()
                last = anchor
                copy = shard.add(anchor, *rest)
                if copy:
                    found.append(copy)
            yield batch_of(found)
        yield batch_of(shard.finds())

    return search


def shared_anchors(whole: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, anchors, crowded): each document's anchors that other documents have too.

    ``crowded`` lists those with more words around them than a shard takes.
    """
    same = Window.partitionBy("anchor")
    crowded = F.col("taken") > SHARD_WORDS
    return (whole.mapInArrow(_anchors(size), "anchor long, doc_id long, words long")
            .withColumn("low", F.min("doc_id").over(same))
            .withColumn("high", F.max("doc_id").over(same))
            .withColumn("taken", F.sum("words").over(same)).where("low < high")
            .groupBy("doc_id").agg(F.collect_list(F.when(~crowded, F.col("anchor"))).alias("anchors"),
                                   F.collect_list(F.when(crowded, F.col("anchor"))).alias("crowded")))


def around(whole: DataFrame, anchors: DataFrame, column: str) -> DataFrame:
    """(doc_id, text, anchors) of the documents that have anchors in ``column``."""
    listed = anchors.where(F.size(column) > 0).select("doc_id", F.col(column).alias("anchors"))
    return whole.join(listed, "doc_id").select("doc_id", "text", "anchors")


def repeated_ranges(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, ranges): word ranges (first, end) that occur in documents with smaller ids."""
    whole = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text")
    anchors = saved(shared_anchors(whole, size), "anchors")
    found = (around(whole, anchors, "anchors")
             .mapInArrow(_stretches(size), "anchor long, stretch string, doc_id long, start int")
             .repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc_id")
             .mapInArrow(_search(size), "doc_id long, first int, end int"))
    # Both tables are written before they are joined, so that Spark can split a frequent window.
    windows = saved(around(whole, anchors, "crowded").mapInArrow(
        _windows(size), "window long, doc_id long, start int"), "windows")
    first = saved(windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                  .where("low < high").select("window", "low"), "first-windows")
    later = (windows.join(first, "window").where("doc_id > low")
             .select("doc_id", F.col("start").alias("first"), (F.col("start") + size).alias("end")))
    return saved(found.unionByName(later).groupBy("doc_id")
                 .agg(F.collect_list(F.struct("first", "end")).alias("ranges")), "ranges")


def _kept(text: str | None, ranges) -> tuple[list[bytes], int]:
    words = (text or "").encode().split()
    gone = np.zeros(len(words) + 1, np.int64)
    for r in ranges or ():
        gone[r["first"]] += 1
        gone[r["end"]] -= 1
    keep = np.cumsum(gone)[:-1] == 0
    return [w for w, k in zip(words, keep) if k], len(words)


def without_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with the kept words joined by single spaces."""

    def drop(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                kept = [_kept(t.as_py(), r.as_py()) for t, r in zip(part.column(1), part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for _, n in kept], pa.int64()),
                     pa.array([n - len(w) for w, n in kept], pa.int64()),
                     pa.array([b" ".join(w) for w, _ in kept], pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"])

    whole = one_row_per_id(documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"))
    return (whole.join(repeated_ranges(whole, size), "doc_id", "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(drop, "doc_id long, n_words long, n_removed long, text string"))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each of all ``documents``, with a digest of what stays."""
    return (without_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
