"""Spelling variants against an edit distance computed pair by pair. All words are made up for the test."""

import random

import pytest

from basketlens.llm import spelling_variants
from basketlens.llm.spelling_variants import count_words, group_variants, single_edits


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def made_up_words():
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 7))) for _ in range(400)}
    return words | {"aaaaaa", "aaaaaaa", "ab" * 900, "ab" * 900 + "c", "x" + "ab" * 900}


def test_tiles_find_single_edits():
    words = sorted(made_up_words())
    near, prefix = single_edits(words[:150], words[100:300])
    for i, a in enumerate(words[:150]):
        for j, b in enumerate(words[100:300]):
            assert near[i, j] == one_edit(a, b), (a, b)


@pytest.mark.parametrize("tile", [3, 64])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    draw = random.Random(tile)
    counts = {w: draw.choice([3, 4, 8, 8, 20, 50]) for w in made_up_words()}
    found = {r.word: r for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w.encode()), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (found[word].n_near, found[word].form, found[word].form_n) == (
            len(near), forms[word], counts[forms[word]] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_counting_words(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_AT_ONCE", 3)
    texts = [None, "", "ÉCOLE école École écoles", "Apple APPLE apple-tree apples2apples", "tiny tiny tiny", "apple " * 9]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n int")
    assert {tuple(r) for r in count_words(documents, min_count=1).collect()} == {
        ("École", 2), ("école", 1), ("écoles", 1), ("apple", 12), ("apples", 2)}


def test_no_words(spark):
    documents = spark.createDataFrame([], "doc_id int, text string")
    assert not group_variants(count_words(documents)).collect()
