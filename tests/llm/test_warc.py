import io

import pytest

from ipmlens.llm.warc import (
    archive_folder, gzip_member, page_record, read_archives, read_records, sha1_base32, write_archives,
)


def test_pages_come_back_with_revisits(spark):
    long = "é\r\n\r\n<p>" * 200_000
    rows = [(3, "u3", "<p>a</p>"), (1, "u1", "<p>a</p>"), (2, None, None), (4, "u\r\nX: 4", ""), (5, "u5", long),
            (6, "u6", long), (None, "u", "<p>a</p>"), (1, "u1", "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as refers_to")
    got = read_archives(write_archives(pages, archive_folder(pages))).collect()
    first = {"<p>a</p>": 1, "": 2, long: 5}
    want = []
    for page_id, _, html in rows:
        html = html or ""
        to = first[html] if page_id is not None and page_id > first[html] else None
        want.append((page_id or 0, len(html.encode()), sha1_base32(html.encode()), "revisit" if to else "response", to,
                     b"" if to else html.encode()))
    assert sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload))
                   for r in got), key=str) == sorted(want, key=str)
    assert read_archives(write_archives(pages.limit(0), archive_folder(pages))).collect() == []


def test_rows_that_share_an_id_keep_their_own_payloads(spark):
    rows = [(1, "u", "<p>a</p>"), (2, "u", "<p>a</p>"), (2, "u", "<p>own</p>"), (3, "u", "<p>own</p>"), (3, "u", "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.refers_to or 0, bytes(r.payload).decode())
                 for r in read_archives(write_archives(pages, archive_folder(pages))).collect())
    assert got == [(1, 0, "<p>a</p>"), (2, 0, "<p>own</p>"), (2, 1, ""), (3, 1, ""), (3, 2, "")]


@pytest.mark.parametrize("damage", [lambda b: b.replace(b"hello", b"hellO"), lambda b: b[:-9], lambda b: b + b"more"])
def test_damaged_records_are_refused(damage):
    record = page_record(1, "u", b"hello" * 10, None)
    assert next(read_records(io.BytesIO(gzip_member(record)))).payload == b"hello" * 10
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(gzip_member(damage(record)))))


def test_an_archive_cut_inside_a_member_is_refused():
    whole = gzip_member(page_record(1, "u", b"hello", None))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(whole + whole[: len(whole) // 2])))
