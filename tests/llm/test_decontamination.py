import numpy as np

from ipmlens.llm.decontamination import find_contamination, tiled_tokens, without_contamination

ITEM = "The quick brown fox jumps over a lazy dog while seven small birds sing in the old tree"


def test_reordered_and_reformatted_passages_are_found(spark):
    words = ITEM.split()
    filler = " ".join(f"f{k}" for k in range(50))
    rows = [(1, f"{filler} {ITEM} {filler}"), (2, " ".join([*words[9:], *filler.split(), *words[:9]])),
            (3, f"{filler} {'; '.join(words).upper()}"), (4, f"{filler} {' '.join(words[:7])} {filler}"),
            (5, None), (6, ""), (7, " ".join(reversed(words))), (1, ITEM), (None, ITEM)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as item_id")
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, "too short"), (13, "")], "item_id long, text string")
    for block in (100, 1):
        got = find_contamination(docs, items, item_block=block).collect()
        assert sorted((r.doc_id or 0, r.item_id) for r in got) == [(0, 10), (1, 10), (1, 10), (2, 10), (3, 10)]
        assert all(r.coverage == 1 for r in got)
    assert sorted(r.doc_id or 0 for r in without_contamination(docs, items).collect()) == [4, 5, 6, 7]
    assert find_contamination(docs, items.limit(0)).collect() == []
    assert find_contamination(docs.limit(0), items).collect() == []


def test_no_token_is_marked_twice():
    # "a b c d e f" against "a b c d e f b c d e f": the second run may not reuse the item's tokens.
    left, right = np.array([0, 1, 1]), np.array([0, 1, 6])
    assert tiled_tokens(left, right, 5) == 6


def test_items_shorter_than_a_seed_match_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "So it is: Forty-two!"), (2, "forty of two"), (3, "two"), (4, None), (5, "x " * 9 + "is forty two so")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "it is forty two"), (3, "...")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage) for r in find_contamination(docs, items).collect())
    assert got == [(1, 1, 1.0), (1, 2, 1.0), (5, 1, 1.0)]
    assert sorted(r.doc_id for r in without_contamination(docs, items).collect()) == [2, 3, 4]


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark):
    docs = spark.createDataFrame([(1, ITEM, 7), (1, "A text of its own.", 8)], "doc_id long, text string, n int")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    for block in (100, 1):
        assert [tuple(r) for r in without_contamination(docs, items, item_block=block).collect()] == [(1, "A text of its own.", 8)]
