import glob

import zstandard

from campuspulse.llm import warc

DATE = "2026-01-05T00:00:00Z"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, None if h is None else h.encode()) for i, u, h in rows], "page_id long, url string, payload binary").fillna(
        {"url": ""}).selectExpr("page_id", "nullif(url, '') as url", "coalesce(payload, cast('' as binary)) as payload")


ROWS = [(5, "http://a.example.com/", "<p>one</p>"), (3, "http://b.example.com/ x\r\ny", "<p>one</p>"), (4, None, "é𓀀\r\n\r\nWARC/1.1\r\n"), (7, "u", None),
        (6, "u", ""), (9, "u", "x" * 300_000), (None, "u", "<p>one</p>"), (8, "u", "P*M\x18\x00\x00\x00\x00")]


def test_archives_give_the_pages_back(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, ROWS), folder, DATE)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(ROWS)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {
        5: ("revisit", 3), None: ("revisit", 3), 7: ("revisit", 6)}
    for page, _, html in ROWS:
        body = (html or "").encode()
        assert got[page].payload_bytes == len(body) and got[page].payload_digest == warc._digest(body)
        assert got[page].payload == (None if got[page].record_type == "revisit" else body)


def test_small_payloads_need_not_be_revisits(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, ROWS), folder, DATE, min_revisit_bytes=5)
    assert {r.page_id for r in warc.read_archives(spark, folder).filter("record_type = 'revisit'").collect()} == {5, None}


def test_files_begin_with_a_dictionary_and_read_as_plain_zstandard(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, [(i, "u", f"<html><body><p>page {i}</p></body></html>" * 9) for i in range(300)]).coalesce(1), folder, DATE)
    for name in glob.glob(f"{folder}/part-*"):
        data = open(name, "rb").read()
        size = int.from_bytes(data[4:8], "little")
        assert data[:4] == bytes.fromhex("5d2a4d18")
        words = zstandard.ZstdCompressionDict(data[8:8 + size])
        plain = zstandard.ZstdDecompressor(dict_data=words).stream_reader(data, read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages(spark, ROWS).limit(0), folder, DATE)
    assert warc.read_archives(spark, folder).count() == 0
