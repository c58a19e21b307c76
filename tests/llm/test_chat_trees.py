import hashlib
import random

import pytest

from ipmlens.llm.chat_trees import escape, format_conversations, read_conversations, unescape
from ipmlens.llm.jobs import conversation_digests


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    parts = ["<", "|", "\\", "[INST]", "[/INST]", "</s>", "<s>", "s>", "[", "turn|>", "<|end|>", "x"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        safe = escape(text)
        assert unescape(safe) == text
        assert not any(mark in safe for mark in ("<|", "[INST]", "[/INST]", "</s>", "<s>"))


# Made-up conversations: some begin alike, some are equal, some say control strings.
CONVERSATIONS = {
    1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello <|end|>")],
    2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Good day")],
    3: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello <|end|>"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "é\n")],
    4: [("system", "Be kind."), ("user", "Bye"), ("assistant", "")],
    5: [("system", "Be kind."), ("user", "Bye"), ("assistant", "")],
    6: [("", ""), ("other", "x")],
    7: [("system", "Be kind.")],
}


def _table(spark):
    rows = [(c, i, role or None, text or None, 0) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int")


@pytest.mark.parametrize("sequence_chars", [1, 10**6])
def test_round_trip_and_tree_layout(spark, sequence_chars):
    sequences = format_conversations(_table(spark), sequence_chars=sequence_chars)
    rows = sequences.collect()
    assert (len(rows) == len(CONVERSATIONS)) == (sequence_chars == 1)
    got = {}
    for r in rows:
        texts = [r.text[t.begin:t.end] for t in r.turns]
        assert "".join(texts) == r.text
        for t in r.turns:
            before = sum(s.end - s.begin for s in t.attends)
            assert t.position == before and all(s.end <= t.begin for s in t.attends)
        for c in r.conversations:
            last = r.turns[c.last_turn]
            got[c.conv_id] = "".join(r.text[s.begin:s.end] for s in (*last.attends, last))
    assert set(got) == set(CONVERSATIONS)
    for c, turns in CONVERSATIONS.items():
        assert got[c] == "".join(f"<|turn|>{escape(r)}<|text|>{escape(t)}<|end|>" for r, t in turns)
    back = read_conversations(sequences).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in back} == CONVERSATIONS
    assert {r.conv_id: r.learnt for r in back} == {
        c: "".join(t for role, t in turns if role == "assistant") for c, turns in CONVERSATIONS.items()}
    assert all(r.formatted_chars == len(got[r.conv_id]) for r in back)


def test_shared_turns_are_written_once(spark):
    rows = format_conversations(_table(spark).coalesce(1)).collect()
    written = sum(len(r.turns) for r in rows)
    prefixes = {tuple(turns[:k]) for turns in CONVERSATIONS.values() for k in range(1, len(turns) + 1)}
    # A sequence that starts in another task repeats the ancestors it needs, at most four here.
    assert len(prefixes) <= written <= len(prefixes) + 4 * (len(rows) - 1)


def test_a_long_conversation_goes_on_in_further_sequences(spark):
    rows = [(1, i, "assistant", f"{i} " * 20) for i in range(30)] + [(2, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    back = read_conversations(format_conversations(table, part_chars=200)).orderBy("conv_id", "part").collect()
    assert [t.text for r in back if r.conv_id == 1 for t in r.turns] == [r[3] for r in rows[:30]]
    assert {r.parts for r in back if r.conv_id == 2} == {1} and len(back) > 5
    assert read_conversations(format_conversations(table.limit(0))).collect() == []


def test_digests_are_those_of_the_plain_conversations(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"{i} " * 20) for i in range(30)] + [(2, 0, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    plain = {c: "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows if r[0] == c) for c in (1, 2)}
    for part_chars in (200, 10**6):
        got = {r.conv_id: r for r in conversation_digests(table, part_chars=part_chars).collect()}
        assert {c: r.turns_sha256 for c, r in got.items()} == {
            c: hashlib.sha256(t.encode()).hexdigest() for c, t in plain.items()}
        assert (got[1].n_turns, got[1].loss_chars, got[2].loss_chars) == (30, sum(len(r[3]) for r in rows[1:30:2]), 0)
