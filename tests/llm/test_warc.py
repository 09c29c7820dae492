import base64
import gzip
import hashlib

from tributary.llm.common import work_path
from tributary.llm.warc import BLOCK_LINES, _connect, find_captures, full_path, read_records, url_key, write_archive

URLS = ["http://a.example.com/1", "http://a.example.com/2?q=1", "https://B.example.com", None, "http://a.example.com/1", "http://[bad", "http://x.org/a b\nc"]
HTML = ["<p>one", "same", "same", None, "", "é" * 100_000, "x\r\n\r\ny"]


def records(spark, n=len(URLS)):
    rows = [(i, URLS[i], None if HTML[i] is None else HTML[i].encode(), "extra") for i in range(n)]
    return spark.createDataFrame(rows, "record_id long, url string, payload binary, digest string")


def test_folders_get_the_scheme_of_their_file_system(spark):
    assert full_path(spark, "/data/x").startswith("file:/")
    files, path = _connect(full_path(spark, "/data/x"))
    assert (files.type_name, path) == ("local", "/data/x")


def test_round_trip(spark):
    folder = work_path(spark, "test-archive")
    archive = write_archive(records(spark), folder)
    found = {r.record_id: r for r in read_records(archive, find_captures(archive, records(spark))).collect()}
    assert len(found) == len(URLS)
    refers = {1: 2, 3: 4}
    for i, html in enumerate(HTML):
        data = (html or "").encode()
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", refers[i]) if i in refers else ("response", None))
        assert r.payload == (None if i in refers else data)


def test_lookup_reads_only_what_is_asked(spark):
    archive = write_archive(records(spark), work_path(spark, "test-archive"), least_bytes=5)
    asked = spark.createDataFrame([("http://a.example.com/1",), ("http://a.example.com/1",), ("http://none.example.com/",)], "url string")
    found = find_captures(archive, asked).collect()
    assert sorted(r.record_id for r in found) == [0, 4]
    assert {r.record_type for r in read_records(archive, find_captures(archive, records(spark))).collect()} == {"response"}


def test_many_blocks_and_one_hot_url(spark):
    n = 3 * BLOCK_LINES
    many = spark.range(n).selectExpr("id AS record_id", "IF(id % 3 = 0, 'http://hot.example.com/', concat('http://s', id, '.example.com/')) AS url",
                                     "CAST(CAST(id AS string) AS binary) AS payload")
    archive = write_archive(many, work_path(spark, "test-archive"))
    assert spark.read.parquet(archive.directory).count() >= 3
    found = find_captures(archive, many)
    assert sorted(r.record_id for r in found.select("record_id").collect()) == list(range(n))


def test_empty_table_and_plain_gzip(spark, tmp_path):
    empty = write_archive(records(spark).limit(0), work_path(spark, "test-archive"))
    assert read_records(empty, find_captures(empty, records(spark))).collect() == []
    write_archive(records(spark, 1), f"{tmp_path}/one")
    with gzip.open(next(tmp_path.glob("one/*.warc.gz"))) as f:
        assert f.read().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_url_keys_keep_sites_together():
    assert url_key("https://www.Example.com:443/x?q#top") == "com,example,www)/x?q"
