"""Planted questions: copied, re-parameterised, and filled inconsistently."""

from __future__ import annotations

import random

import pytest

from waybill.llm.benchmark_leaks import benchmark_leaks, drop_leaks, overlap, template

# Made-up benchmark questions.
ITEMS = [
    (1, "A train leaves the station at 9 with 120 people. At the next stop Maria and 15 friends get off, then Maria waits 20 minutes for a bus. How many stay on?"),
    (2, "If the farmer sells 12 kg of apples for 30 dollars and keeps 12 kg for the winter, how much would all of the apples have cost?"),
    (3, "too short to tell"),
    (None, None),
]
COPY = ITEMS[0][1]
RENAMED = "A train leaves the station at 7 with 340 people. At the next stop Jean Luc and 4 friends get off, then Jean Luc waits 35 minutes for a bus. How many stay on?"
UNITS = "if the farmer sells 1,250 lb of apples for 99 euros and keeps 1,250 lb for the winter, how much would all of the apples have cost"
MIXED_UP = "if the farmer sells 40 kg of apples for 99 dollars and keeps 17 kg for the winter, how much would all of the apples have cost"


@pytest.fixture()
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id LONG, text STRING")


def test_finds_leaks_and_leaves_clean_texts(documents, benchmark):
    rng = random.Random(1)
    filler = lambda: " ".join(rng.choice("one two 3 Four the of and. to in a, was for".split()) for _ in range(300))
    planted = {1: COPY, 2: RENAMED, 3: UNITS, 4: MIXED_UP, 5: "too short to tell", 6: "A train leaves the station at 9."}
    rows = [(i, f"{filler()} {t} {filler()}") for i, t in planted.items()]
    rows += [(10, filler()), (11, None), (12, ""), (13, COPY), (13, COPY), (None, COPY), (14, f"{UNITS}. {COPY}")]
    docs = documents(rows).withColumnsRenamed({"lang": "item_id", "source": "items"})
    found = benchmark_leaks(docs, benchmark).collect()
    assert sorted(((r.doc_id or 0, r.item_id) for r in found)) == [(0, 1), (1, 1), (2, 1), (3, 2), (13, 1), (13, 1), (14, 1), (14, 2)]
    assert {r.doc_id: r.changed_slots > 0 for r in found if r.doc_id in (1, 2, 3)} == {1: False, 2: True, 3: True}
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [4, 5, 6, 10, 11, 12]
    assert benchmark_leaks(docs.where("false"), benchmark).count() == 0 == benchmark_leaks(docs, benchmark.where("false")).count()


def test_templates_ignore_what_fills_them():
    assert template(COPY)[0].tolist() == template(RENAMED)[0].tolist()
    assert template(None)[0].tolist() == []


def test_words_put_in_or_left_out_do_not_hide_a_leak(documents, benchmark):
    more = COPY.replace("At the next stop", "At the very next stop")
    less = COPY.replace("the next stop", "next stop")
    both = more.replace("waits 20 minutes for a bus", "waits 20 minutes for bus")
    docs = documents([(1, more), (2, less), (3, both), (4, f"before it all. {more} after it all")])
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_names_that_open_sentences_are_placeholders():
    """Made-up question whose sentences open with a name."""
    item = "Maria bought 5 pears. Maria gave 3 of them to a friend. Maria then ate what was left of them at home."
    assert template(item)[0].tolist() == template(item.replace("Maria", "Jean Luc"))[0].tolist()
    assert overlap(template(item.replace("Maria", "Jean Luc")), template(item)) == (1.0, 2)


def test_short_items_are_found_whole(spark, documents):
    """Made-up short questions; other numbers make another question."""
    short = spark.createDataFrame([(1, "What is 7 plus 12?"), (2, "Who is the mayor of Lower Wexton?"), (3, "Why not?")], "item_id LONG, text STRING")
    docs = documents([
        (1, "Quiz: what is 7 plus 12? Nineteen"), (2, "what is 8 plus 12?"), (3, "Who is the Mayor of lower Wexton Maria Jones asked"),
        (4, "Why not? Who is the mayor of Lower Town?"), (5, None), (6, "What is 7 plus 12? " * 2000),
    ])
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, short).collect()) == [(1, 1), (3, 2), (6, 1)]
    assert sorted(r.doc_id for r in drop_leaks(docs, short).collect()) == [2, 4, 5]
