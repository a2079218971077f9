"""The pipeline from end to end over a small corpus with planted cases."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"xa": "ka ti mo ru ne".split(), "xb": "schu ber tze lich ung".split()}


def test_every_stage_takes_effect(spark, tmp_out):
    rng = random.Random(12)
    text = lambda lang, n=70: " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(n))
    question = text("xa", 30)
    rows = [(i, text("xb" if i % 4 else "xa"), "xb" if i % 4 else "xa", f"s{i % 3}") for i in range(60)]
    rows += [(100, rows[0][1], "xa", "s0"), (101, rows[1][1] + " ber", "xb", "s1"), (102, f"{text('xa')} {question} {text('xa')}", None, "s2")]
    # Made-up address.
    rows += [(103, "12 34 !", None, "s0"), (104, None, None, None), (105, f"{text('xb')} someone.else@mail.example {text('xb')}", "xb", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id LONG, text STRING").write.parquet(f"{tmp_out}/benchmark.parquet")

    left = spark.read.parquet(f"{tmp_out}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, left, tmp_out), f"test-{name}")
        assert kept.columns == docs.columns
        gone[name] = {r.doc_id for r in left.collect()} - {r.doc_id for r in kept.collect()}
        left = kept
    assert gone == {"language": {103, 104}, "near_duplicates": {100, 101}, "benchmark_leaks": {102}, "personal_data": set()}
    assert "[EMAIL]" in left.where("doc_id = 105").first().text

    mixed = corpus_pipeline.run(spark, tmp_out).collect()
    assert mixed and {r.doc_id for r in mixed} <= {r.doc_id for r in left.collect()}
    assert all(r.n_chars == len(r.text) for r in mixed)
