import random
import re

from ipmlens.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_turns


def shortest(codes):
    """(cost, audit) by trying all edits over ever longer prefixes."""
    accept = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    states = {"": (0, "")}
    for row in [*re.findall("..", codes), None]:
        for _ in range(3):
            for q, (cost, audit) in list(states.items()):
                to = "a" if q == "u" else "u"
                states[to] = min(states.get(to, (999, "")), (cost + 5, audit + "I"))
        if row is None:
            break
        after = {}
        for q, (cost, audit) in states.items():
            options = [(q, 2, "D")]
            if row[1] in "-t":
                extra = 5 * (row[1] == "t")
                options += [(accept[q][row[0]], extra, "K")] if row[0] in accept[q] else []
                options.append(("a" if q == "u" else "u", 1 + extra, "R"))
            for to, more, edit in options:
                after[to] = min(after.get(to, (999, "")), (cost + more, audit + edit))
        states = after
    return min(states[q] for q in ("", "a") if q in states)


def test_repairs_are_cheapest_and_first_in_order():
    rng = random.Random(4)
    for _ in range(3000):
        codes = "".join(rng.choice("suuaa-") + rng.choice("-----bdt") for _ in range(rng.randrange(12)))
        assert cheapest_edits(codes) == shortest(codes), codes
        roles = "".join((role or {"s": "s", "u": "u", "a": "a"}[codes[2 * row - 2]])[0]
                        for row, role in repaired_turns(codes, cheapest_edits(codes)[1]))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_a_very_long_conversation_is_searched_in_one_sweep():
    cost, audit = cheapest_edits("u-" * 100_000)
    assert (cost, len(audit)) == (50_000, 100_000)


def test_faults_and_mended_turns(spark):
    # Made-up conversations: each has one known fault.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Hi. \n"),
            (2, 0, "user", "Why?"), (2, None, "user", "Early."), (2, 1, "assistant", "Because"), (3, 5, None, None),
            (4, 0, "user", "Only me."), (None, 0, "user", "Lost.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, row string")
    reports, turns = repair_conversations(table)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in reports.collect()}
    assert got == {1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 0, 0, 1, 1, 3, "KRD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                   4: (0, 0, 0, 0, 0, 2, "D")}
    texts = {}
    for r in turns.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts == {1: [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Hi. \n")],
                     2: [("user", "Early."), ("assistant", "Why?")]}
    reports, turns = repair_conversations(table.limit(0))
    assert reports.collect() == turns.collect() == []
