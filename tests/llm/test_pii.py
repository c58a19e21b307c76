import re

from pyspark.sql import functions as F

from ipmlens.llm.pii import (
    identifier_spans, personal_data, redacted, span_text, terms_by_kind, without_personal_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up identifiers.
TEXTS = [
    "1.2.3.4.5.6.7.8 a@b.c_x@y.z 4111 1111 1111 1111-5 +1 (555) 123-4567.. a@b@c.d",
    "4111-1111-1111-1111 x 4111  1111111111111 999.1.1.1 é😀 007.0.0.255 q.w@e.r.t. 1 4111111111111111",
    None, "", "+49 30 1234567890123456", "a@b.c." * 50, "41111111111111114111111111111111", "x+1a@b.co 4111111111111112",
    "a" * 200_000 + "1" * 200_000 + " " + "1.2x" * 50_000,
]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_identifiers_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in docs.select("doc_id", span_text(identifier_spans(F.col("text"))).alias("s")).collect():
        text = TEXTS[row.doc_id] or ""
        if len(text) > 10_000:
            assert row.s == ""
            continue
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert row.s == ",".join(want)


def test_words_that_disclose_are_generalised_or_removed(spark):
    rows = [(i, f"some text about river {i} mailto user{i}@example.org and the river flows") for i in range(40)]
    rows += [(100 + i, "the river and the text flows about some river") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as found")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(got) == 240 and all(not got[100 + i].terms for i in range(200))
    for i in range(40):
        assert [rows[i][1][s.start:s.end] for s in got[i].terms] == ["mailto"]
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[3] == "some text about river 3  [EMAIL] and the river flows" and clean[100] == rows[40][1]
    assert without_personal_data(docs).columns == docs.columns


def test_copies_do_not_make_a_word_telling_and_odd_rows(spark):
    rows = [(i, "ask zorro a@b.cd now") for i in range(50)] + [(None, "x a@b.cd"), (1, None), (1, None)]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 53 and not any(r.terms for r in got)


def test_a_name_that_gives_one_person_away_is_masked_everywhere(spark):
    # Made-up people and addresses.
    rows = [(i, f"note {'abcdefgh'[i]}x: contact Zorbel at z@example.org today") for i in range(8)]
    rows += [(10 + i, f"contact us at the desk today, note {'abcdefgh'[i % 8]}x {i}") for i in range(80)]
    rows += [(100, "ZORBEL was here; Zorbels were not"), (None, "ask Zorbel")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[0] == "note ax: contact [DETAIL] at [EMAIL] today" and clean[10] == rows[8][1]
    assert clean[100] == "[DETAIL] was here; Zorbels were not" and clean[None] == "ask [DETAIL]"


def test_overlapping_spans_share_a_label(spark):
    spans = "array(named_struct('kind','ip','start',6,'end',9), named_struct('kind','email','start',2,'end',7))"
    row = spark.range(1).select(redacted(F.lit("ab12345678cd"), F.expr(spans)).alias("t")).first()
    assert row.t == "ab[EMAIL]8cd"[:9] + "8cd"


def test_spans_of_words_are_listed_by_kind(spark):
    spans = [("removed", 1, 2), ("term", 3, 4), ("removed", 5, 6), ("term", 7, 8)]
    table = spark.createDataFrame([(spans,), ([],)], "terms array<struct<kind:string,start:int,end:int>>")
    got = [r[0] for r in table.select(span_text(terms_by_kind(F.col("terms")))).collect()]
    assert got == ["term:3:4,term:7:8,removed:1:2,removed:5:6", ""]
