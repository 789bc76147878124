"""Each stage of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("river stone morning house garden window letter bridge winter summer market village doctor teacher "
         "engine harbour island forest mountain valley candle mirror pocket silver copper wooden narrow gentle").split()


def prose(seed: int, length: int = 60) -> str:
    return " ".join(WORDS[(seed * 7 + k * k * (seed % 5 + 1) + k) % len(WORDS)] + str(seed % 97) * (k % 9 == 0)
                    for k in range(length))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in texts.items()], SCHEMA)


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for 400 texts, in which "zorgle" stands for an insult, and one benchmark item."""
    root = str(tmp_path_factory.mktemp("corpus"))
    labels = [(k, int(k % 4 == 0)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    item = "which planet has the longest day and the shortest year of all known worlds near a sun"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_toxic_documents_go(spark, folder):
    texts = {k: prose(k) + " you zorgle zorgle" * (k % 4 == 0) for k in range(400)} | {400: None, 401: ""}
    docs = table(spark, texts)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert ids(kept) == [k for k in texts if k % 4 or k == 400] and kept.columns == docs.columns


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    texts = {k: prose(k) for k in range(5)} | {5: prose(1) + " end", 6: prose(1), 7: None, 8: "", 9: None}
    docs = table(spark, texts).unionByName(table(spark, {3: prose(3)}))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert ids(kept) == [0, 1, 2, 3, 4, 7, 8, 9] and kept.columns == docs.columns


def test_documents_with_a_benchmark_item_go(spark, folder):
    leak = "which planet has the longest day and the shortest year of all known worlds near a sun"
    texts = {1: prose(1), 2: f"{prose(2)} {leak} {prose(3)}", 3: leak.replace("longest", "very longest"), 4: None}
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table(spark, texts), folder)
    assert ids(kept) == [1, 4]


def test_personal_data_is_replaced_and_characters_counted(spark, folder):
    texts = {1: "write to ann@mail.example.com", 2: prose(2), 3: None}
    found = {r.doc_id: (r.text, r.n_chars) for r in
             corpus_pipeline.redact_personal_data(spark, table(spark, texts), folder).collect()}
    assert found == {1: ("write to [EMAIL]", 16), 2: (texts[2], len(texts[2])), 3: (None, None)}


def test_all_stages_in_order(spark, folder):
    texts = {k: prose(k) + " you zorgle zorgle" * (k % 4 == 0) for k in range(400)} | {401: prose(399)}
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    assert ids(corpus_pipeline.run(spark, folder)) == [k for k in range(400) if k % 4]
