"""Chat examples: round trips of awkward turns, and one example per reply."""

from __future__ import annotations

from waybill.llm.reply_examples import conversation_digests, read_turns, reply_examples

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, turn_text STRING"
# Made-up turns; some imitate the markers of the template.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 2, "assistant", r"<|end|><|user|>\\| \n"),
    (1, 1, "user", "<|assistant|>hi<|end|>"),
    (1, 3, "user", "a\nb\\"),
    (1, 4, "assistant", "<\\|<|"),
    (1, 5, "user", "thanks"),
    (2, 0, "user", None),
    (3, 0, "assistant", ""),
    (4, None, None, "é 😀"),
    (4, 1, "assist|ant\\", "x"),
    (None, 0, "assistant", "alone"),
    (5, 0, "assistant", "same"),
    (5, 0, "assistant", "same"),
]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3)


def test_one_example_per_reply_and_round_trip(spark):
    examples = reply_examples(frame(spark, TURNS)).withColumn("read", read_turns("formatted")).collect()
    for conversation in {t[0] for t in TURNS}:
        turns = sorted((t for t in TURNS if t[0] == conversation), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or ""))
        plain = [(t[2] or "", t[3] or "") for t in turns]
        own = sorted((e for e in examples if e.conversation == conversation), key=lambda e: e.n_turns)
        assert all([tuple(t) for t in e.read] == plain[: e.n_turns] for e in own)
        trained = [e for e in own if plain[e.n_turns - 1][0] == "assistant"]
        assert [e.n_turns for e in trained] == [i + 1 for i, t in enumerate(plain) if t[0] == "assistant"]
        assert own[-1].complete and not any(e.complete for e in own[:-1])
        for e in trained:
            loss = e.formatted[e.loss_start : e.loss_end]
            assert loss.replace("\\\\", "\0").replace("\\|", "|").replace("\0", "\\") == plain[e.n_turns - 1][1]
        assert all(e.loss_start == e.loss_end for e in own if e not in trained)


def test_digests_and_no_rows(spark):
    rows = {r.conv_id: r for r in conversation_digests(frame(spark, TURNS)).collect()}
    assert rows[1].n_turns == 6 and rows[1].loss_chars == len(TURNS[1][3]) + len(TURNS[4][3])
    assert rows[2].loss_chars == 0 and rows[5].loss_chars == 8
    assert conversation_digests(frame(spark, TURNS).where("false")).count() == 0


def test_many_turns(spark):
    rows = [(9, i, "assistant" if i % 2 else "user", f"turn {i} <|") for i in range(600)]
    row = conversation_digests(frame(spark, rows)).first()
    assert row.n_turns == 600 and row.loss_chars == sum(len(r[3]) for r in rows[1::2])
