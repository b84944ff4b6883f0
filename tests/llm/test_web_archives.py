"""Web archives: pages written and read back, and damaged files, all made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from marketlake.llm.web_archives import archived_pages, read_archives, record_bytes, salvage, write_archives

SCHEMA = "page_id long, url string, html string, digest string, first int"


def page_rows():
    long = "<p>é界</p>" * 30
    texts = [None, "", "short", "short", long, "x" * 99, "x" * 99, "y" * 100, "y" * 100, long, long,
             "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 5, "z" * 3_000_000]
    rows = [(i + 1, [None, "http://a b/\r\nX: 1", "http://c/é"][i % 3], t, "d", 1) for i, t in enumerate(texts)]
    return rows + [(None, "http://n/", long, None, None), (5, "http://again/", long, None, None)]


def test_pages_survive_a_round_trip(spark, tmp_path):
    rows = page_rows()
    files = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "archives"))
    records = read_archives(files).cache()
    assert records.where("gap IS NOT NULL").count() == 0
    least = {}
    for page, _, text, *_ in rows:
        if page is not None and len((text or "").encode()) >= 100:
            least[text] = min(page, least.get(text, page))
    expected = []
    for page, _, text, *_ in rows:
        content = (text or "").encode()
        first = least.get(text, page) if page is not None else None
        first = None if first == page else first
        expected.append((page, len(content), hashlib.sha256(content).hexdigest(),
                         "revisit" if first else "response", first))
    pages = archived_pages(records).drop("url").collect()
    order = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, pages), key=order) == sorted(expected, key=order)
    assert {r.url for r in archived_pages(records).collect()} >= {None, "http://a%20b/%0D%0AX:%201", "http://c/é"}


def test_empty_tables(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert files.count() == 0 and read_archives(files).count() == 0


def members(count: int, packed: bool) -> list[bytes]:
    draw = random.Random(count)
    found = []
    for i in range(count):
        content = draw.randbytes(draw.choice([0, 10, 70_000]))
        record = record_bytes(i, "http://a/", content, len(content), hashlib.sha256(content).hexdigest(), "2024-01-01T00:00:00Z")
        found.append(gzip.compress(record) if packed else record)
    return found


def read(data: bytes):
    found = list(salvage(pa.BufferReader(data)))
    ends = sorted({(start, end) for start, end, *_ in found})
    assert ends[0][0] == 0 and ends[-1][1] == len(data)
    assert all(a[1] == b[0] for a, b in zip(ends, ends[1:])), "the ranges must cover the file"
    return [int(h["page-id"]) for _, _, h, _, _ in found if h], [f for f in found if f[4]]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_hits(packed):
    good = members(12, packed)
    assert read(b"".join(good)) == (list(range(12)), [])
    broken = list(good)
    broken[2] = broken[2][:-6] + b"?" + broken[2][-5:]      # a changed byte near the end
    broken[5] = broken[5][:len(broken[5]) // 2]             # a lost second half
    broken[8] = b"\x00junk\x1f\x8b\x08WARC/1.0\r\n" + broken[8]  # junk that looks like a start
    broken[11] = broken[11][:-5]                            # the file was cut off
    pages, gaps = read(b"".join(broken))
    assert pages == [0, 1, 3, 4, 6, 7, 8, 9, 10]
    starts = [sum(map(len, broken[:i])) for i in range(13)]
    assert [(g[0], g[1]) for g in gaps] == [
        (starts[2], starts[3]), (starts[5], starts[6]), (starts[8], starts[9] - len(good[8])), (starts[11], starts[12])]
    assert all(g[4] for g in gaps)


def test_every_single_flipped_byte_loses_one_record_at_most():
    good = members(1, True) + [gzip.compress(record_bytes(
        i, None, b"text", 4, hashlib.sha256(b"text").hexdigest(), "2024-01-01T00:00:00Z")) for i in (1, 2, 3)]
    data = b"".join(good)
    for at in range(len(good[0]), len(good[0]) + len(good[1])):
        changed = data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1:]
        pages, gaps = read(changed)
        assert [p for p in pages if p != 1] == [0, 2, 3] and (1 in pages) != bool(gaps)


def test_wrong_lengths_and_several_records_in_a_member():
    one, two = members(2, False)
    wrong = one.replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9")
    assert read(wrong + two)[0] == [1]
    assert read(gzip.compress(one + two))[0] == [0, 1]
    assert read(b"no archive at all")[0] == []
    assert list(salvage(pa.BufferReader(b""))) == []
