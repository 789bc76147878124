"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the tables to learn from.  All but the last
return the columns of ``documents``.  Documents without text pass as empty ones.
Documents without an id can't be compared with others, so no stage drops them as
duplicates or for a passage of the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from carepath.llm.scratch import one_row_per_id, read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    labels = read_table(spark, folder, "labels")
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, and one row of each id."""
    docs = one_row_per_id(docs)
    groups = near_duplicates.near_duplicate_groups(docs, near_duplicates.Settings(shingle_words=5))
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain a passage of a benchmark item."""
    items = read_table(spark, folder, "benchmark")
    found = decontamination.contaminated_documents(docs, items)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count characters anew."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it."""
    return byte_bpe.encode_documents(docs, byte_bpe.vocabulary_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
