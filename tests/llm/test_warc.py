import gzip

from offerloom.llm.storage import new_folder, opened
from offerloom.llm.warc import digest_of, page_of, read_records, record_id, write_archives

DATE = "2019-01-01T00:00:00Z"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_records_come_back_whole(spark):
    rows = [(k, f"http://a.example/{k}?q=é x", f"<p>page {k % 70} é</p>\r\n\r\n" * (1 + k % 9)) for k in range(300)]
    rows += [(900, None, None), (901, "u", ""), (902, "u", "long " * 400_000), (None, "u", "no id"), (-5, "u", rows[3][2]), (5, rows[5][1], rows[5][2])]
    index = write_archives(pages(spark, rows), new_folder(spark, "warc"), DATE)
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in rows:
        payload, start = (html or "").encode(), first.get(html or "")
        revisit = start is not None and start != i
        want.append((str(i), "revisit" if revisit else "response", start if revisit else None, None if revisit else payload, len(payload), digest_of(payload)))
    got = [(str(r.page_id), r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload else r.payload, r.payload_bytes, r.payload_digest) for r in read_records(index).collect()]
    clean = lambda records: sorted((i, kind, str(to), None if data is None else bytes(data), n, digest) for i, kind, to, data, n, digest in records)
    assert [(*r[:3], r[3] or b"", *r[4:]) for r in clean(got)] == [(*r[:3], r[3] or b"", *r[4:]) for r in clean(want)]


def test_small_payloads_can_be_stored_each_time(spark):
    index = write_archives(pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")]), new_folder(spark, "warc"), DATE, min_revisit_bytes=3)
    assert {r.page_id: r.record_type for r in read_records(index).collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_selected_records_are_read_by_their_range(spark):
    index = write_archives(pages(spark, [(k, f"http://a.example/{k}", f"page {k}") for k in range(50)]), new_folder(spark, "warc"), DATE)
    some = index.where("page_id IN (7, 31)")
    assert {r.page_id: bytes(r.payload) for r in read_records(some).collect()} == {7: b"page 7", 31: b"page 31"}
    row = some.first()
    record = gzip.decompress(opened(row.file).read_at(row.length, row.offset))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n")


def test_ids_and_empty_table(spark):
    assert [page_of(record_id(i)) for i in (0, 5, -5, 2**62, None)] == [0, 5, -5, 2**62, None]
    assert read_records(write_archives(pages(spark, []), new_folder(spark, "warc"), DATE)).collect() == []
