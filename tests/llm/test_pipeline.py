"""All stages of the corpus pipeline on small made-up documents, with columns named like the stages' own."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars int, n_tokens int, target string, score double, source_size int, size int"


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect(spark, scratch):
    draw = random.Random(4)
    good = lambda: " ".join(draw.choice("the river house old friend walked along quietly towards morning light".split()) + str(draw.randint(0, 99))
                            for _ in range(60)) + "."
    copied = good()
    texts = [good() for _ in range(60)] + [copied] * 5 + ["too short", None, "", "qzx vvk " * 40]
    write(spark, scratch, [(i, t, "ab"[i % 2], "en", 1, 7, "mine", 0.25, 8, 9) for i, t in enumerate(texts)],
          [(i, int(i < 60), 0) for i in range(69)])
    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in found}
    assert kept <= set(range(65)) and len(kept & set(range(60, 65))) <= 1 and len(kept) > 30
    assert {(r.document_n_tokens, r.target, r.score, r.source_size, r["size"]) for r in found} == {(7, "mine", 0.25, 8, 9)}
    assert all(r.n_tokens == len(r.token_ids) > 0 and r.n_chars == len(r.text) for r in found)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_no_documents(spark, scratch, labels):
    write(spark, scratch, [], labels)
    assert corpus_pipeline.run(spark, scratch).collect() == []
