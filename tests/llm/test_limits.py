"""More languages than bits in a word, and passages of very different lengths, made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from carepath.llm.decontamination import _align, alignment_scores
from carepath.llm.language import fit_languages, identify_languages


def test_more_languages_than_bits_in_a_word(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"lang{k:03d}" for k in range(130)]
    rng = np.random.default_rng(3)
    words = {name: ["".join(rng.choice(list(letters), 7)) for _ in range(12)] for name in names}
    rows = [(k * 2 + half, " ".join(words[name][half * 4:half * 4 + 8]), name)
            for k, name in enumerate(names) for half in (0, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(documents, documents.select("doc_id", "lang"))
    assert model.filters.shape[0] == 3
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents, model).collect()}
    assert found == {doc: name for doc, _, name in rows}


def test_alignment_does_not_depend_on_the_other_pairs():
    rng = np.random.default_rng(4)
    items = [rng.integers(3, 60, rng.integers(1, 40)) for _ in range(300)]
    passages = [rng.integers(3, 60, 30000 if k % 100 == 7 else rng.integers(0, 90)) for k in range(300)]
    lists = pa.list_(pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(range(300)), pa.array(items, lists),
                                        pa.array(passages, lists)], names=["doc_id", "item_id", "item", "words"])
    together = next(_align([batch])).column("score").to_numpy()
    alone = [alignment_scores([i], [p])[0] for i, p in zip(items, passages)]
    assert np.allclose(together, alone) and 0 < together.max() <= 1
    assert len(next(_align([batch.slice(0, 0)]))) == 0
