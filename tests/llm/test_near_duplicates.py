import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ipmlens.llm.components import HUB_PARTS, connected_components, join_split
from ipmlens.llm.near_duplicates import fingerprint_links, index_positions, near_duplicate_groups, one_per_group


def simhash(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(ids, near):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(ids, 2):
        if near(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in ids}


def test_every_set_of_shared_positions_holds_an_index_set():
    for shared in range(1, 9):
        chosen = [set(c) for c in index_positions(shared)]
        assert all(any(c <= set(s) for c in chosen) for s in combinations(range(8), shared))


@pytest.mark.parametrize("max_bits", [0, 2, 4, 7])
def test_links_connect_what_brute_force_connects(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(-2**63, 2**63, 12)
    bits = {int(c) for c in centres}
    for c in centres.tolist() * 12:
        for b in rng.integers(0, 63, rng.integers(0, 6)):
            c ^= 1 << int(b)
        bits.add(c)
    bits = sorted(bits)
    want = groups(bits, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits)
    links = fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long"), max_bits)
    got = dict(map(tuple, connected_components(links).collect()))
    assert {b: got.get(b, b) for b in bits} == want


def test_documents_get_fingerprints_and_groups(spark):
    rng = random.Random(1)
    base = [f"word{rng.randrange(500)}" for _ in range(400)]
    rows = [(9, " ".join(base)), (4, " ".join(base).upper()), (7, " ".join([*base, "end"])), (5, None), (6, " \n"),
            (8, "Only two"), (3, "a b c d e f g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "'x' as bits")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = {i: simhash(t) for i, t in rows}
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert {r.doc_id for r in one_per_group(docs).collect()} == set(want.values())
    assert one_per_group(docs).columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(5, 5), (None, 3), (900, 901)], "a long, b long")
    got = dict(map(tuple, connected_components(chain).collect()))
    assert {got[i] for i in range(1, 301)} == {0} and got[901] == 900


def test_a_text_of_its_own_stays_when_its_id_is_shared(spark):
    copy, own = "one two three four five six seven", "nothing like the others in any way at all"
    rows = [(1, copy, "a"), (5, copy, "b"), (5, own, "c"), (6, copy, "d"), (None, copy, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    assert sorted(r.fingerprint for r in one_per_group(docs).collect()) == ["a", "c", "e"]


def test_a_hub_is_joined_in_several_tasks(spark):
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in plain}
    rows = spark.range(8000).selectExpr("id AS a", "if(id % 4 = 0, id, 1L) AS hub")
    values = rows.groupBy("hub").agg(F.count("*").alias("n"))
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        joined = join_split(rows, values, "hub")
        assert joined.exceptAll(rows.join(values, "hub")).isEmpty() and joined.count() == 8000
        largest = joined.where("hub = 1").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert HUB_PARTS > 4 and largest < 6000 * 0.6
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_star_of_near_copies_is_one_group(spark):
    centre = 0x0123456789ABCDEF
    star = [centre, *(centre ^ (1 << a) ^ (1 << b) for a, b in combinations(range(62), 2))]
    links = fingerprint_links(spark.createDataFrame([(b,) for b in star], "bits long"))
    roots = {r.root for r in connected_components(links).collect()}
    assert roots == {min(star)}
