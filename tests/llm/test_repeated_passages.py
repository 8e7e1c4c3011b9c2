"""Passage removal and its index against plain searches. All texts are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from basketlens.llm import repeated_passages
from basketlens.llm.fm_index import FMIndex
from basketlens.llm.repeated_passages import find_repeats, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_matching_statistics():
    for seed in range(60):
        draw = random.Random(seed)
        texts = [np.array([draw.randint(1, draw.choice([2, 3, 9])) for _ in range(draw.randint(1, 20))]) for _ in range(draw.randint(1, 9))]
        owners, depth = np.array([draw.randint(0, 4) for _ in texts]), draw.choice([1, 2, 5, 8])
        index = FMIndex(np.concatenate([np.append(t, 0) for t in texts]), np.repeat(owners, [len(t) + 1 for t in texts]), depth)
        for text, owner, found in zip(texts, owners, index.matches(texts, owners), strict=True):
            earlier = ["," + ",".join(map(str, t)) + "," for t, o in zip(texts, owners) if o < owner]
            for i in range(len(text)):
                lengths = [n for n in range(1, min(depth, len(text) - i) + 1)
                           if any("," + ",".join(map(str, text[i:i + n])) + "," in e for e in earlier)]
                assert found[i] == max(lengths, default=0)


def test_word_hashes_do_not_depend_on_place():
    words = [b"a", b"ab", b"\xc3\xa9", b"\0", b"\0\0", b"x" * 300_000, b"a"]
    alone = [word_hashes(w)[0] for w in words]
    assert len(set(alone)) == len(words) - 1
    assert word_hashes(b" \n".join(words)).tolist() == alone and not len(word_hashes(b"")) and not len(word_hashes(b" \t"))


def rows():
    draw = random.Random(2)
    some = lambda n: " ".join(draw.choice("red blue green one two three".split()) + str(draw.randint(0, 400)) for _ in range(n))
    license_text, long = some(61), some(400)
    texts = [None, "", "short", some(49), long, long, long + " end", "start\n" + long.replace(" ", "\t"), "same " * 500, "same " * 90]
    texts += [f"{some(30)} {license_text}\x0b{some(30)}" for _ in range(12)]
    texts += [" ".join(long.split()[i:i + 120]) + " " + license_text for i in range(0, 200, 23)]
    out = [(i * 3 % 41, t, "x", 1) for i, t in enumerate(texts)]
    return out + [out[5], (None, long, "x", 1)]


@pytest.mark.parametrize("crowd", [1, 2000])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    documents = spark.createDataFrame(rows(), "doc_id bigint, text string, hash string, start int")
    first = {}
    for key, text, *_ in rows():
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            if key is not None:
                first[tuple(words[i:i + 50])] = min(key, first.get(tuple(words[i:i + 50]), key))
    expected = []
    for key, text, *_ in rows():
        words = WORD.findall(text or "")
        covered = {i + k for i in range(len(words) - 49) if key is not None and first[tuple(words[i:i + 50])] < key for k in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        expected.append((key, len(words), len(covered), hashlib.sha256(" ".join(words).encode()).hexdigest(), kept if covered else None))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in find_repeats(documents).collect())
    assert any(e[2] for e in expected)


def test_ids_may_be_strings(spark):
    text = " ".join(map(str, range(70)))
    found = find_repeats(spark.createDataFrame([("b", text), ("a", text + " more")], "doc_id string, text string"))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {"a": 0, "b": 70}


def test_no_documents(spark):
    assert not find_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect()
