"""Repair of conversations made up for the test: known repairs, long ones in blocks, odd rows."""

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place long, digest string"


def repaired(spark, turns):
    report, kept = repair_conversations(spark, spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(3))
    texts = {}
    for r in sorted(kept.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r.asDict() for r in report.collect()}, texts


def test_known_repairs(spark):
    report, texts = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),        # sound
        (2, 0, "user", "Why?"), (2, 2, "user", "How?"), (2, 3, "assistant", "So"),              # an answer is missing, one is cut
        (3, 5, "user", "Why?"), (3, 5, "user", "Why?"), (3, 6, "user", " \n"), (3, None, None, None),
        (None, None, "assistant", "No one asked.")])
    assert {k: r["audit"] for k, r in report.items()} == {1: "KKK", 2: "KIKK", 3: "DKDDI", None: "IK"}
    assert report[2]["cost"] == 3 and report[2]["gaps"] == 1 and report[2]["truncated"] == 1
    assert texts[2] == [("user", "Why?"), ("assistant", ""), ("user", "How?"), ("assistant", "So")]
    assert (report[3]["blank"], report[3]["duplicate"], report[3]["gaps"]) == (2, 1, 0)
    assert report[3]["cost"] == 3 * 3 + 2 and texts[3] == [("user", "Why?"), ("assistant", "")]
    assert report[None]["cost"] == 2 and texts[None] == [("user", ""), ("assistant", "No one asked.")]


@pytest.mark.parametrize("block", [2, 7])
def test_blocks_do_not_matter(spark, monkeypatch, block):
    turns = [(k % 3, k // 3, "user" if k % 7 < 4 else "assistant", f"{'Same' if k % 5 == 0 else k}{'.' if k % 4 else ''}")
             for k in range(300)]
    whole = repaired(spark, turns)
    monkeypatch.setattr(conversations, "BLOCK", block)
    assert repaired(spark, turns) == whole


def test_no_conversations(spark):
    assert repaired(spark, []) == ({}, {})
