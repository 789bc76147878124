"""Both joins on shingle sets against all pairs, on made-up texts with copies, edits and odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from carepath.llm import near_duplicates, set_links, shingle_join

SCHEMA = "doc_id long, text string, key string, row long, component string"


def made_up_texts() -> dict[int, str | None]:
    draw = random.Random(5)
    texts = {1: None, 2: "", 3: " \n\t", 4: "Two words", 5: "two WORDS", 6: "one", 7: "!"}
    for size in (12, 40, 45, 300, 1500):
        base = [f"w{draw.randrange(4000)}" for _ in range(size)]
        for edits in [0, 0, 1, 1, 2, 3, *range(1, 1 + size // 12, max(1, size // 150))]:
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(size)] = f"x{draw.randrange(10 ** 6)}"
            texts[len(texts) + 1] = " ".join(words)
    return texts


def groups_by_all_pairs(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {doc: doc for doc in texts}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {doc: low if c == high else c for doc, c in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in texts}


@pytest.mark.parametrize("find, size, percent", [
    (near_duplicates.near_duplicate_groups, 4, 80), (shingle_join.similar_document_groups, 3, 90)])
def test_groups_equal_all_pairs(spark, find, size, percent):
    texts = made_up_texts()
    rows = [(doc, text, "x", 1, None) for doc, text in texts.items()]
    odd = [(None, texts[20], None, None, None), rows[9], rows[9], (9, texts[9], "other", 2, "y")]
    found = find(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(texts, size, percent)
    assert find(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("few", [1, 10 ** 6])
def test_small_and_large_buckets_give_the_same_links(spark, monkeypatch, few):
    monkeypatch.setattr(set_links, "FEW_MEMBERS", few)
    texts = made_up_texts()
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups_by_all_pairs(texts, 4, 80)


def test_many_copies_just_below_the_threshold_are_ruled_out_by_bitmaps(spark, monkeypatch):
    draw = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for copy in range(60):  # made up: any two copies are alike by about 0.72
        words = list(base)
        for k in range(3):
            words[draw.randrange(50 * k + 4, 50 * k + 46)] = f"x{copy}-{k}"
        texts.append((copy, " ".join(words)))
    counted = {}

    def count(frame, label, saved=set_links.saved):
        table = saved(frame, label)
        counted[label] = table.count()
        return table

    monkeypatch.setattr(set_links, "saved", count)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    expected = groups_by_all_pairs(dict(texts), 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert counted["members"] > 60 and counted["compared"] + counted["pairs"] < 120


def test_repeated_id_counts_as_one_of_its_texts(spark):
    rows = [(1, "a b c d e f g h"), (1, "i j k l m n o p"), (2, "a b c d e f g h"), (3, "i j k l m n o p")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert found.count() == 3 and sorted(groups.values()) in ([1, 1, 3], [1, 1, 2])


@pytest.mark.parametrize("size", [1, 9, 10, 11, 57, 999, 20000])
def test_linked_sizes_share_a_tile_with_enough_segments(size):
    settings = shingle_join.Settings()
    for other in {size, size * 100 // 90}:
        differing = settings.most_differing(size + other)
        shared = set(settings.tiles(size)) & set(settings.tiles(other))
        assert not differing or any(segments - spare > differing for _, segments, spare in shared)
