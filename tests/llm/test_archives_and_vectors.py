"""Archive round trip and vector search against brute force on made-up rows."""

import base64
import gzip
import hashlib

import numpy as np

from dockwise.llm.archives import archive_pages, convert_archives, read_warc
from dockwise.llm.nearest import nearest_vectors


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a b", "é\r\n\r\nx"), (2, None, "é\r\n\r\nx"), (3, "u", None), (4, "u", ""), (5, "u", "z"), (None, "u", "z")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc")).collect()}
    assert len(got) == 6
    for page, _, html in rows:
        body = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
    assert {p: r.refers_to for p, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}


def test_existing_archive_files_are_converted(spark, tmp_path):
    # Made-up archive files of both versions, one of them broken.
    page = b"HTTP/1.0 200 OK\nServer: x\n\n<p>\n\nhello"
    one = (b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain 20\n1 0 Example Origin\n\n\n"
           + b"http://a.example/x y 1.2.3.4 19961104142103 text/html %d\n" % len(page) + page + b"\n"
           + b"dns:a.example 1.2.3.4 1996 text/dns 4\nabcd\n")
    two = (b"filedesc://two.arc 0.0.0.0 20010923142103 text/plain 200 - - 0 two.arc 11\n2 0 Example\n"
           + b"ftp://b.example/f 1.2.3.4 20011104142103 text/plain 200 - - 88 two.arc 9\nshort")
    broken = one + b"no length here\nlost"
    for name, data in (("one.arc", one), ("two.arc.gz", gzip.compress(two[:90]) + gzip.compress(two[90:])),
                       ("broken.arc", broken), ("cut.arc.gz", gzip.compress(one)[:-20]), ("empty.arc", b"")):
        (tmp_path / name).write_bytes(data)
    files = spark.read.format("binaryFile").load(str(tmp_path / "*.arc*"))
    got = {}
    for r in convert_archives(files, str(tmp_path / "warc")).collect():
        got.setdefault(r.file.rsplit("/", 1)[1], []).append(next(read_warc(r.archive)) if r.error is None else r.error)
    info, response, dns = got["one.arc"]
    assert (info[0]["WARC-Type"], info[0]["WARC-Filename"]) == ("warcinfo", "one.arc")
    assert response[0]["WARC-Type"] == "response" and response[1] == page
    assert (response[0]["WARC-Target-URI"], response[0]["WARC-Date"]) == ("http://a.example/x y", "1996-11-04T14:21:03Z")
    assert response[0]["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(b"<p>\n\nhello").digest()).decode()
    assert (dns[0]["WARC-Type"], dns[0]["WARC-Date"], dns[1]) == ("response", "1996-01-01T00:00:00Z", b"abcd")
    info, resource = got["two.arc.gz"]
    assert (resource[0]["WARC-Type"], resource[0]["WARC-Truncated"], resource[1]) == ("resource", "unspecified", b"short")
    assert "WARC-Truncated" not in info[0] and info[1] == b"2 0 Example"
    assert [r[1] for r in got["broken.arc"][:3]] == [r[1] for r in got["one.arc"]] and "no length here" in got["broken.arc"][3]
    assert len(got["cut.arc.gz"]) == 1 and isinstance(got["cut.arc.gz"][0], str) and "empty.arc" not in got
    ids = [r[0]["WARC-Record-ID"] for rows in got.values() for r in rows if isinstance(r, tuple)]
    assert len(set(ids)) == len(ids) == 8


def test_search_reaches_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(data, data.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own.vec_id))
        assert len(own) == 20
    assert got.query_id.nunique() == 150 and hits >= 0.9 * 3000


def test_search_fills_the_list_of_outliers(spark):
    rng = np.random.default_rng(5)
    far = np.zeros((3, 16))
    far[:, 0] = 50
    points = np.vstack([far, rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)]]) + 0.01 * rng.normal(size=(3003, 16))
    data = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest_vectors(data, data.where("vec_id < 6"), recall=0.01).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == dict.fromkeys(range(6), 20)
