import hashlib
import io

import pytest

from isobar.llm.warc import archived_pages, read_archives, read_warc, warc_record, write_archives
from isobar.session import scratch_path
from isobar.sources.tables import read_table


def described(pages):
    """Payload size, digest, kind and reference of every page, from grouping all payloads."""
    data = [(i, (html or "").encode()) for i, html in pages]
    last = {}
    for i, p in data:
        if len(p) >= 1000 and i is not None:
            last[p] = max(last.get(p, i), i)
    rows = []
    for i, p in data:
        first = last.get(p, i)
        revisit = first != i
        rows.append(str((i, len(p), hashlib.sha1(p).hexdigest(), "revisit" if revisit else "response", first if revisit else None)))
    return sorted(rows)


def listed(result):
    return sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in result.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pages = [tuple(r) for r in read_table(spark, tables, "pages").select("page_id", "html").collect()]
    assert listed(archived_pages(spark, tables)) == described(pages)


PAGES = [
    (1, "http://a.example/é x", "long page " * 200), (2, None, "long page " * 200), (3, "http://b.example", "short"),
    (4, "http://b.example", "short"), (5, "", None), (6, "http://c.example", ""), (7, "x", "\r\n\r\n" * 400),
    (8, "x", "你" * 400_000), (None, "y", "long page " * 200), (None, "z", "no id " * 300), (2, None, "long page " * 200),
]


def test_odd_rows_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as first", "'x' as digest")
    records = read_archives(write_archives(pages, scratch_path(spark, "archive"), max_bytes=2000))
    assert listed(records) == described([(i, h) for i, _, h in PAGES])
    full = {r.page_id: bytes(r.payload) for r in records.collect() if r.record_type == "response" and r.page_id}
    assert all(full[i] == (h or "").encode() for i, _, h in PAGES if i in full)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, scratch_path(spark, "archive"))).count() == 0


def test_damage_is_an_error():
    good = warc_record(1, "u", b"payload") + warc_record(2, None, b"", 1)
    assert [r["page_id"] for r in read_warc(io.BytesIO(good))] == [1, 2]
    with pytest.raises(ValueError):
        list(read_warc(io.BytesIO(good[:-10])))
