"""Conversation repairs are the cheapest there are, and legal."""

import itertools
import re

from riskloom.llm import conversation_repair

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest_by_trial(rows, most_inserts=3):
    """Try every sequence of edits; returns the least (cost, letters)."""
    found = []
    choices = [["D"] if row == "x" else ["D", "K", "Ru", "Ra"] for row in rows]
    for edits in itertools.product(*choices):
        for inserts in itertools.product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            if sum(map(len, inserts)) > most_inserts:
                continue
            roles, letters, cost = inserts[0], "I" * len(inserts[0]), 2 * len(inserts[0])
            for row, edit, inserted in zip(rows, edits, inserts[1:]):
                roles += {"D": "", "K": row.lower(), "Ru": "u", "Ra": "a"}[edit] + inserted
                cost += {"D": 3, "K": 0}.get(edit, 2) + (row.isupper() and edit != "D") + 2 * len(inserted)
                letters += edit[0] + "I" * len(inserted)
            if LEGAL.fullmatch(roles):
                found.append((cost, letters))
    return min(found)


def test_edits_equal_a_trial_of_all():
    for size in range(4):
        for rows in itertools.product("suaoUAx" if size < 3 else "suAx", repeat=size):
            assert conversation_repair.cheapest_edits("".join(rows)) == cheapest_by_trial(rows), rows


def test_long_conversations_are_repaired_in_linear_steps():
    cost, edits = conversation_repair.cheapest_edits("u" * 5000)
    assert cost == 5000 and edits == "KR" * 2500


def test_repair_of_odd_rows(spark):
    # Made up for the test: nulls, a repeated row, equal turns, a missing turn and a null id.
    rows = [
        (1, 0, "system", "Be brief.", 0),
        (1, 1, "user", "Hi!", 0),
        (1, 1, "user", "Hi!", 0),
        (1, 4, "assistant", "Hello", 0),
        (2, None, None, None, 0),
        (2, None, "user", "\n\t ", 0),
        (None, 7, "tool", "Done. ", 0),
        (3, 0, "user", "Why?", 0),
        (3, 1, "assistant", "So.", 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = {r["conv_id"]: r for r in conversation_repair.repair(df).collect()}

    def counts(key):
        return [got[key][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]

    assert counts(1) == [2, 0, 1, 1, 1, 4, "KKDK"]
    assert [tuple(t) for t in got[1]["repaired"]] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello")]
    assert counts(2) == [0, 2, 0, 0, 1, 6, "DD"] and got[2]["repaired"] == []
    assert counts(None) == [0, 0, 0, 0, 0, 3, "D"]
    assert counts(3) == [0, 0, 0, 0, 0, 0, "KK"]


def test_inserted_turns_have_an_empty_text(spark):
    # Made up for the test: the last question has no answer, and the other conversation no question.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 2, "user", "So?"), (2, 0, "assistant", "Hm."), (2, 1, "user", "Oh.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["repaired"]] for r in conversation_repair.repair(df).collect()}
    assert got[1] == [("user", "Hi."), ("assistant", "Yes."), ("user", "So?"), ("assistant", "")]
    assert got[2] == [("user", ""), ("assistant", "Hm."), ("user", "Oh."), ("assistant", "")]


def test_repair_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair(empty).collect() == []
