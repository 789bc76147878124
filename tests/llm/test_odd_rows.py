"""Every operator on rows that the test makes up: nulls, empty and long texts, copies, no rows."""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepath.llm import (
    byte_bpe,
    decontamination,
    language,
    near_duplicates,
    nearest_vectors,
    quality,
    repeated_passages,
    token_files,
    toxicity,
)
from carepath.llm.words import split_words, word_grams

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string"
PASSAGE = " ".join(f"word{k}" for k in range(40))
LONG = " ".join(f"Long{k % 4999}" for k in range(60000))
TEXTS = {
    1: PASSAGE + " first", 2: None, 3: "", 4: " \n\t ", 5: PASSAGE + " first", 6: PASSAGE + " other end",
    7: LONG, 8: "ünï cödé — 漢字", 9: "!!! ... 123", 10: "a" * 30000,
    11: "write ann@mail.example.com or +1 (462) 555-7216, host 84.12.144.201",
}


@pytest.fixture(scope="module", params=["rows", "none"])
def documents(request, spark):
    rows = [(k, t, "en", None, None, "x") for k, t in TEXTS.items()] if request.param == "rows" else []
    return spark.createDataFrame(rows, SCHEMA)


def collected(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_near_duplicates(documents):
    found = collected(near_duplicates.near_duplicate_groups(documents))
    if found:
        groups = {k: r.component_id for k, r in found.items()}
        assert groups == {k: 1 if k in (5, 6) else k for k in TEXTS}
        assert [found[k].n_shingles for k in (2, 3, 4, 10)] == [0, 0, 0, 1]


def check_repeats_by_brute_force(documents, texts):
    found, first = collected(repeated_passages.without_repeats(documents)), {}
    for doc, row in sorted(found.items()):
        words = (texts[doc] or "").encode().split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), doc) < doc:
                gone |= set(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), kept)
    return found


def test_repeated_passages_equal_brute_force(documents):
    check_repeats_by_brute_force(documents, TEXTS)


def test_line_in_many_surroundings_keeps_indexes_small(spark):
    lines = pa.array([f"all rights reserved {k}" for k in range(2000)])
    line = lines[int(word_grams(split_words(lines), 4)[0].argmin())].as_py()
    texts = {k: " ".join([*(f"a{k % 12000 * j % 9973}" for j in range(1, 12)), line,
                          *(f"b{k * j % 9967}" for j in range(1, 12))]) for k in range(16000)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    anchors = repeated_passages.shared_anchors(documents).select(F.explode("anchors").alias("anchor"))
    largest = anchors.groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert (largest or 0) * 14 <= repeated_passages.SHARD_WORDS
    found = check_repeats_by_brute_force(documents, texts)
    assert sum(r.n_removed > 0 for r in found.values()) >= 4000


def test_repeated_ids_count_once_in_passages(spark):
    rows = [(1, PASSAGE), (2, PASSAGE + " b"), (2, "a " + PASSAGE), (2, "a " + PASSAGE)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in found} == {(1, PASSAGE), (2, "a")} and len(found) == 2


def test_byte_bpe_round_trip(documents):
    ranks = byte_bpe.vocabulary_ranks()
    encoded = byte_bpe.encode_documents(documents, ranks)
    for doc, row in collected(byte_bpe.decode_documents(encoded, ranks)).items():
        assert row.text == (TEXTS[doc] or "")
    for doc, row in collected(byte_bpe.round_trip_digests(documents, ranks)).items():
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[doc] or "").encode()).hexdigest()


def test_token_files_equal_whole_texts(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        written = token_files.write_token_files(documents, source.read(), str(tmp_path), end_id=1)
    found, start = collected(token_files.read_token_files(written, str(tmp_path))), 0
    tokenizer = Tokenizer.from_file(path)
    for doc, row in sorted(found.items()):
        ids = tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(array("I", ids).tobytes())
        start += len(ids)


@pytest.mark.parametrize("known", [[], [(1, 1), (6, 1)], [(1, 1), (6, 0), (7, 1), (8, 0), (99, None)]])
def test_scores_stay_between_zero_and_one(spark, documents, known):
    for label, fit, score in (("toxic", toxicity.fit_toxicity, toxicity.score_toxicity),
                              ("quality", quality.fit_quality, quality.score_quality)):
        labels = spark.createDataFrame(known, f"doc_id long, {label} int")
        found = collected(score(documents, fit(documents, labels)))
        assert len(found) == documents.count()
        assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_keeps_the_share_of_toxic_labels_in_a_smaller_sample(spark):
    # Made-up texts: "zorgle" stands for an insult, and every other toxic label is on a text without it.
    words = "the river runs past old stone houses on every quiet morning".split()
    texts = [(k, " ".join(["zorgle"] * (k % 18 == 0) + words[k % 7:] + words[:k % 7])) for k in range(1800)]
    texts = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 9 == 0)) for k in range(1800)], "doc_id long, toxic int")
    plain = texts.where("doc_id % 18 != 0")
    means = [toxicity.score_toxicity(plain, toxicity.fit_toxicity(texts, labels, rows))
             .agg({"score": "avg"}).first()[0] for rows in (5000, 200)]
    assert means == pytest.approx([1 / 17, 1 / 17], abs=0.03)


def test_languages(documents):
    model = language.fit_languages(documents, documents.select("doc_id", "lang"))
    for doc, row in collected(language.identify_languages(documents, model)).items():
        assert row.lang_pred == ("und" if doc in (2, 3, 4, 9) else "en")


def test_edited_passage_is_found(spark, documents):
    edited = PASSAGE.replace("word7 ", "changed ").replace("word21 ", "")
    items = spark.createDataFrame([(1, edited), (2, None), (3, "two words"), (4, "none of this occurs")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in
             decontamination.contaminated_documents(documents, items).collect()}
    assert found == ({(1, 1), (5, 1), (6, 1)} if documents.count() else set())


def test_item_in_a_third_of_all_documents_is_found(spark):
    item = "seven brown foxes carried their winter apples over a frozen lake before the long night began".split()
    other = "we walk to town and buy bread with milk for all our friends who stay at home".split()
    texts = {k: other[k:] + (item if k % 3 == 0 else []) + other[:k] for k in range(9)}
    texts[9] = other + item[:9]
    texts[10] = item[7:] + other
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    edited = ["unknown" if k % 5 == 4 else word for k, word in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(documents, items).collect()}
    assert found == {(0, 1), (3, 1), (6, 1), (9, 1), (10, 1), (0, 2), (3, 2), (6, 2)}


def test_nearest_vectors(spark):
    nan, schema = float("nan"), "vec_id long, embedding array<float>"
    rows = [(k, [float(k), 1.0, 0.0]) for k in range(30)] + [
        (30, None), (31, [0.0, 0.0, 0.0]), (32, [nan, 1.0, 1.0]), (33, [None, 1.0, 1.0]), (34, [2.0, 1.0, 0.0])]
    vectors = spark.createDataFrame(rows, schema)
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id in (2, 31)")).collect()
    ranked = [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])]
    assert ranked[:5] == [(34, 0.0), (1, 1.0), (3, 1.0), (0, 2.0), (4, 2.0)] and len(ranked) == 10
    none = vectors.where("false")
    assert nearest_vectors.nearest_vectors(none, none).count() == 0
