"""The corpus pipeline on a small made-up corpus whose flaws are known."""

import re

from tests.llm.samples import sentences

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    passage = sentences(5000, 30, 3000)
    shared = "this very line stands in many of the documents"
    texts = {i: sentences(i, 120, 3000) for i in range(80)}
    texts |= {i: f"{texts[i]}\n{shared}" for i in range(5)}
    texts[10] += "\n" + passage
    texts |= {100: re.sub(r"(\w) ", r"\1## ", texts[11]), 101: "too short", 102: None}
    texts[103] = texts[20].replace(texts[20].split()[60], "changed")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append({r.doc_id: r for r in docs.collect()})
    judged, deduped, distinct, clean = left
    assert set(judged) == set(deduped) == set(texts) - {100, 101, 102}
    assert [i for i in range(5) if shared in deduped[i].text] == [4]
    assert set(distinct) == set(clean) == set(deduped) - {103}
    assert clean[10].text.strip() == texts[10].removesuffix(passage).strip()
    assert all(r.n_chars == len(r.text) for r in clean.values())
    assert all(clean[i].text == texts[i] for i in range(11, 80))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(clean)
    assert sum(r.length for r in packed) == sum(len(r.text.split()) + 1 for r in clean.values())


def test_one_row_of_each_group_stays_when_ids_repeat(spark, tmp_path):
    a, b, c = (sentences(i, 120, 3000) for i in range(3))
    near_a = a.replace(a.split()[60], "changed")
    rows = [(1, a), (1, a), (2, b), (2, near_a), (None, c), (None, c), (3, c), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.near_dedup(spark, docs, str(tmp_path)).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (3, c), (4, None), (4, None)], key=str)
