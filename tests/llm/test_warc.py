import gzip
import hashlib
import random

import pytest

from tillpoint.llm import warc
from tillpoint.llm.warc import archive_files, read_warc, with_revisits, write_warc


def records(spark, rows):
    return spark.createDataFrame(rows, "id long, uri string, payload binary")


ROWS = [(i, f"http://h/{i}", (f"<p>page {i % 7}</p>" * 90).encode()) for i in range(60)]
ROWS += [(100, None, None), (101, "u\r\nX: 1", b""), (102, "u", b"short"), (103, "u", b"short"), (104, "ü", "é".encode() * 2_000_000)]
ROWS += [(None, "u", b"z" * 2000), (105, "u", b"z" * 2000), (105, "u", b"z" * 2000), (106, "u", b"WARC/1.1\r\n\r\n" * 200)]


@pytest.mark.parametrize("range_bytes", [97, 5_000, 32_000_000])
def test_round_trip_in_any_ranges(spark, tmp_path, range_bytes):
    files = write_warc(with_revisits(records(spark, ROWS)).coalesce(3), f"file://{tmp_path}/archive")
    found = read_warc(files, range_bytes).collect()
    latest = {}
    for i, _, payload in ROWS:
        if i is not None and len(payload or b"") >= 1000:
            latest[payload] = max(i, latest.get(payload, i))
    expected = []
    for i, _, payload in ROWS:
        payload = payload or b""
        other = latest.get(payload) if i is not None and latest.get(payload) != i else None
        kind = "response" if other is None else "revisit"
        refers = None if other is None else f"urn:record:{other}"
        expected.append((f"urn:record:{'' if i is None else i}", kind, refers, len(payload), hashlib.sha1(payload).hexdigest(), payload if other is None else None))
    order = lambda r: (r[0], r[1])
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_length, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=order) == sorted(expected, key=order)


def test_archives_are_plain_gzip_and_can_be_listed(spark, tmp_path):
    write_warc(with_revisits(records(spark, ROWS[:5])).coalesce(1), f"file://{tmp_path}/archive")
    listed = archive_files(spark, str(tmp_path))
    text = b"".join(gzip.decompress(open(r.file.removeprefix("file:"), "rb").read()) for r in listed.collect())
    assert text.count(b"WARC-Type: response") == 5
    assert read_warc(listed).count() == 5


def test_archives_are_read_once(tmp_path, monkeypatch):
    pages = [warc._member({"id": i, "uri": "u", "payload": random.Random(i).randbytes(900), "refers_to": None}) for i in range(4000)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(pages))
    size, read, more = sum(map(len, pages)), [], warc._Held.more

    def counted(held):
        before = held.source.tell()
        found = more(held)
        read.append(held.source.tell() - before)
        return found

    monkeypatch.setattr(warc._Held, "more", counted)
    for step in (1_500_000, 10**9):
        read.clear()
        found = [r for start in range(0, size, step) for r in warc.records_in_range(str(tmp_path / "a.warc.gz"), start, start + step)]
        assert [r["record_id"] for r in found] == [f"urn:record:{i}" for i in range(4000)]
        assert size <= sum(read) < 1.5 * size


def test_empty_table(spark, tmp_path):
    assert read_warc(write_warc(with_revisits(records(spark, [])), f"file://{tmp_path}/archive")).count() == 0
