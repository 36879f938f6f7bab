"""WARC derivatives, token rollups and nearest neighbours, on rows made up for the tests."""

import gzip
import math

import numpy as np
from pyspark.sql import functions as F

from busdrift.llm import permutation_index, token_rollups, warc

RESPONSE = "record_id string, target_uri string, warc_date string, http_headers string, payload string, payload_digest string, content string"


def test_derivatives_refer_to_their_response(spark, tmp_path):
    page = ('<html lang="fr"><title>A &amp; B</title><script>var x="<p>no</p>"</script><!-- <a href="/no"> --><p>One  two</p>'
            '<div>th<b>ree</b></div><a class=x href="/next?a=1&amp;b=2">on</a><a href=\'http://o.org/\'>off</a>')
    rows = [("<urn:uuid:1>", "http://a.org/x", "2029-10-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: b", page, "sha1:ABC", "clash"),
            ("<urn:uuid:2>", None, None, None, None, None, None), (None, "http://[bad", None, None, "<a href='x'>open <!-- end", None, None)]
    records = warc.derivatives(spark.createDataFrame(rows, RESPONSE)).collect()
    assert len(records) == 6 and len({r.record_id for r in records}) == 6
    about, text = records[:2]
    assert about.refers_to == text.refers_to == "<urn:uuid:1>" and about.concurrent_to == text.record_id
    assert text.content == "A & B\nOne two\nthree\nonoff"
    assert about.content.split("\r\n") == [
        "title: A & B", "language: fr", "source-payload-digest: sha1:ABC", "source-http-header: HTTP/1.1 200 OK",
        "source-http-header: X-A: b", "outlink: http://a.org/next?a=1&b=2", "outlink: http://o.org/", ""]
    assert records[3].content == "" and records[5].content == "open"
    warc.write_warc(spark.createDataFrame(records).coalesce(1), str(tmp_path / "out"))
    (path,) = (tmp_path / "out").glob("*.gz")
    data = gzip.decompress(path.read_bytes())
    for r in records:  # read back by Content-Length, as WARC readers do
        head, _, data = data.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and data[:size].decode() == r.content and data[size: size + 4] == b"\r\n\r\n"
        assert warc.digest(data[:size]) == r.block_digest
        data = data[size + 4:]
    assert data == b""


def test_rollups_follow_changes_and_ignore_replays(spark, tmp_path):
    kind = "struct<source:string,lang:string,tokenizer:string,n_tokens:bigint>"
    batch = lambda *rows: spark.createDataFrame(list(rows), f"before {kind}, after {kind}, tokens string").coalesce(1)
    a, b, none = ("web", "en", "v1", 10), ("web", None, "v1", 5), (None, None, "v1", None)
    store = str(tmp_path / "store")
    current = lambda: {tuple(r) for r in token_rollups.totals(spark, store).collect()}
    for _ in range(2):
        token_rollups.commit(store, "one", batch((None, a, "x"), (None, a, "x"), (None, b, "x"), (None, none, "x")))
        assert current() == {("web", "en", "v1", 2, 20), ("web", None, "v1", 1, 5), (None, None, "v1", 1, 0)}
    token_rollups.commit(store, "two", batch((a, ("web", "en", "v2", 12), "x"), (b, None, "x"), (a, ("web", "en", "v1", 7), "x")))
    token_rollups.commit(store, "three", batch())
    assert current() == {("web", "en", "v1", 1, 7), ("web", "en", "v2", 1, 12), (None, None, "v1", 1, 0)}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(0, 1, (3000, 16)) + rng.normal(0, 2, (20, 16))[np.arange(3000) % 20]
    made[2900:] = made[0]  # many equal vectors: ties go to the smaller id
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [math.nan] * 16), (3003, [None] + [1.0] * 15), (3004, [1.0]), (3005, [math.inf] * 16), (None, [1.0] * 16)]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(made)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"q": F.lit(1), "b": F.lit(1), "rank": F.lit(1)})
    found: dict = {}
    for r in permutation_index.nearest(table, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = np.array([v for _, v in rows[:3000]])
    hits = 0
    assert set(found) == set(range(0, 3000, 100))
    for query, got in found.items():
        gap = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(3000), gap)) if i != query][:10]
        assert all(math.isclose(gap[i], s, abs_tol=1e-12) for i, s in got) and len(got) == 10
        hits += len(set(want) & {i for i, _ in got})
    assert [i for i, _ in found[0]] == list(range(2900, 2910))
    assert hits >= 0.9 * 10 * len(found)
    assert permutation_index.nearest(table.where("vec_id < 0"), "true").collect() == []
