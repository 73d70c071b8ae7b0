import hashlib
import zipfile

from payforge.llm.warc_zip import ArchiveReader, pack_record, read_records, unpack_record, write_archives, write_pages


def test_pages_survive_the_round_trip(spark, tmp_path):
    big, other = "é" * 500, "x" * 999
    html = [None, "", other, other, big, big, big, "<p>\r\n\r\n</p>", "long " * 400_000]
    rows = [(i, None if i == 1 else f"http://a/{i}\r\nü", h, "k") for i, h in enumerate(html)] + [(None, "u", big, "k"), (6, "v", big, "k")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, _digest string")
    got = read_records(write_pages(df.repartition(3), f"file://{tmp_path}/a")).collect()
    want = []
    for key, url, text, _ in rows:
        payload = (text or "").encode()
        revisit = text == big and key != 6
        want.append((key, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                     6 if revisit else None, url, None if revisit else payload))
    order = lambda r: (r[0] is None, r[0] or 0, r[5] or "")
    assert sorted(map(tuple, ((*r[:6], r[6] and bytes(r[6]) if r[6] is not None else None) for r in got)), key=order) == sorted(want, key=order)
    assert read_records(write_pages(df.limit(0), f"file://{tmp_path}/b")).isEmpty()


def test_archives_roll_over_and_are_plain_zip_files(tmp_path):
    records = [(f"<urn:page:{i}>", pack_record(i, "u", bytes([i]) * 3000, hashlib.sha1(bytes([i]) * 3000).hexdigest(), None)) for i in range(9)]
    uris = list(write_archives(iter(records), f"file://{tmp_path}/z", most_bytes=3 * len(records[0][1])))
    assert len(uris) >= 3
    seen = []
    for uri in uris:
        with zipfile.ZipFile(uri[7:]) as z:
            assert z.testzip() is None and {i.compress_type for i in z.infolist()} == {zipfile.ZIP_STORED}
        with ArchiveReader(uri) as archive:
            for urn, at, length in archive.index():
                (record,) = archive.records(at, [length])
                seen.append((urn, record["page_id"]))
    assert seen == [(f"<urn:page:{i}>", i) for i in range(9)]


def test_zip64_sizes_and_comment(tmp_path):
    path = tmp_path / "c.zip"
    with zipfile.ZipFile(path, "w") as z:
        with z.open(zipfile.ZipInfo("a"), "w", force_zip64=True) as m:
            m.write(b"abc")
        z.writestr("packed", b"x" * 99, compress_type=zipfile.ZIP_DEFLATED)
        z.comment = b"c" * 65_000
    with ArchiveReader(f"file://{path}") as archive:
        assert list(archive.members) == ["a"]
        assert archive._read(*archive.members["a"]) == b"abc"


def test_directory_with_zip64_end_record(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 2)
    path = tmp_path / "d.zip"
    with zipfile.ZipFile(path, "w") as z:
        for name in "abc":
            z.writestr(name, name * 5)
    with ArchiveReader(f"file://{path}") as archive:
        assert {n: archive._read(*m) for n, m in archive.members.items()} == {n: n.encode() * 5 for n in "abc"}


def test_header_values_keep_line_ends_out():
    record = unpack_record(pack_record(3, "a\r\nB: c", b"", hashlib.sha1(b"").hexdigest(), None))
    assert record["url"] == "a\r\nB: c" and record["payload"] == b""
