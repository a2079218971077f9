"""Held-out accuracy on made-up texts in which one of a few words is toxic."""

from __future__ import annotations

import random

from waybill.llm.toxicity import fit_toxicity, score_toxicity


def test_finds_toxic_words_anywhere(spark, documents):
    rng = random.Random(7)
    vocabulary = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnrst"]
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(5, 80))]
        if toxic := i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Vexo!", "zuvix", "Wobzy"]))
        rows.append((i, " ".join(words), "xx"))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame(labels[:600] + [(5000, 1), (None, None)], "doc_id LONG, toxic INT")
    docs = documents([*rows, (1000, None), (1001, ""), (1002, "bal " * 20000 + "zuvix")])
    model = fit_toxicity(docs, known)
    scored = {r.doc_id: r for r in score_toxicity(docs.withColumnRenamed("source", "score"), *model).collect()}
    right = [scored[i].predicted == y for i, y in labels[600:]]
    assert sum(right) / len(right) > 0.95
    assert scored[1002].predicted == 1 and scored[1000].predicted == 0 and scored[1000].score == scored[1001].score
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scored.values())


def test_one_class_only(spark, documents):
    docs = documents([(1, "a"), (1, "a")])
    model = fit_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id LONG, toxic INT"))
    assert [r.score for r in score_toxicity(docs, *model).collect()] == [0.0, 0.0]


def test_cuts_follow_the_real_share_of_toxic_documents(spark, documents):
    """A word that more clean than toxic documents have does not make a text toxic,
    though half of the few examples to learn from are toxic."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnrst"]
    rows, labels = [], []
    for i in range(4000):
        words = [rng.choice(vocabulary) for _ in range(20)]
        toxic = i % 10 == 0
        if toxic or i % 10 == 1:
            words.insert(rng.randrange(20), "zuvix" if toxic and i % 50 else "wobzy")
        if i % 10 == 2:
            words.insert(rng.randrange(20), "wobzy")
        rows.append((i, " ".join(words), "xx"))
        labels.append((i, int(toxic)))
    docs = documents(rows)
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id LONG, toxic INT"), max_examples=150)
    flagged = {r.doc_id for r in score_toxicity(docs, *model).where("predicted = 1").collect()}
    assert sum(i % 10 == 0 for i in flagged) / len(flagged) > 0.8


def test_no_documents(spark, documents):
    none = documents([(1, "a")]).where("false")
    model = fit_toxicity(none, spark.createDataFrame([(1, 0), (2, 1)], "doc_id LONG, toxic INT"))
    assert score_toxicity(none, *model).count() == 0
