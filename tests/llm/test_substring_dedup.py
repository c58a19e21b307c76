import random
import re

from ipmlens.llm import substring_dedup
from ipmlens.llm.substring_dedup import WINDOW, bucket_count, remove_repeated_passages


def expected(rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    smallest = {}
    for i, w in sorted(words):
        for k in range(len(w) - WINDOW + 1):
            smallest.setdefault(tuple(w[k:k + WINDOW]), i)
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - WINDOW + 1) if smallest[tuple(w[k:k + WINDOW])] < i for j in range(WINDOW)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_equals_brute_force_with_shifted_and_overlapping_passages(spark):
    rng = random.Random(3)
    passages = [[f"w{rng.randrange(40)}" for _ in range(rng.choice((12, 13, 14, 30)))] for _ in range(12)]
    rows = [(i, " ".join(x for _ in range(rng.randrange(5)) for x in (
        *(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(9))), *rng.choice(passages)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\t \n"), (103, rows[5][1]), (104, " é x " * 30), (105, "é x\n" * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for buckets in (1, 7):
        got = remove_repeated_passages(docs, buckets=buckets).collect()
        assert sorted(map(tuple, got)) == expected(rows)


def test_repeated_rows_missing_ids_and_extra_columns(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0), (2, text, 0)],
                                 "doc_id long, text string, places int")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()))
    assert got == [(0, 20, 0), (1, 20, 0), (1, 20, 0), (2, 20, 20)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_more_text_makes_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1000)
    rng = random.Random(4)
    shared = " ".join(f"s{k}" for k in range(20))
    rows = [(i, " ".join([*(f"u{rng.randrange(10**6)}" for _ in range(30)), shared])) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert bucket_count(docs.limit(0)) == small
    assert bucket_count(docs) == -(-sum(len(t) for _, t in rows) // 1000) > small
    assert sorted(map(tuple, remove_repeated_passages(docs).collect())) == expected(rows)
