"""The corpus pipeline on a few documents; texts and the credential are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice('bdfgklm')}{rng.randrange(4000)}" for _ in range(n))


def test_stages_drop_mask_and_mix(spark, tmp_path):
    rng = random.Random(3)
    clean, other, leaked = prose(rng, 200), prose(rng, 150), prose(rng, 60)
    secret = "password = Zk93hTq0Lm27Xw"
    rows = [(1, clean), (2, clean), (3, f"{other} {secret}"), (4, f"{prose(rng, 80)} {leaked}"), (5, "too short"),
            (6, None), (3, f"{other} {secret}")]
    documents = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in rows]
    spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} == {1, 3}
    assert all("Zk93hTq0Lm27Xw" not in r.text for r in mixed)
    assert sum(r.n_words for r in mixed) >= 350


def test_a_copy_does_not_take_another_text_of_its_id_along(spark):
    rng = random.Random(4)
    first, other, third = prose(rng, 100), prose(rng, 100), prose(rng, 100)
    rows = [(1, first), (7, first), (7, other), (7, other), (8, third), (8, f"{third} end"), (None, first)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.deduplicate(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (7, other), (8, third), (None, first)], key=str)


def test_cleaning_measures_each_text_once(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    judged, cleaned = (df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")
                       for df in (corpus_pipeline.quality.clean_lines(docs), corpus_pipeline.clean(spark, docs, "")))
    assert 0 < cleaned <= judged
