"""Archives, neighbours and chats, on made-up rows and on the small tables."""

from __future__ import annotations

import hashlib
import io
import tempfile
from collections import defaultdict
from datetime import datetime

import numpy as np
import zstandard

from huddle.llm import chat, neighbours, warc


def test_archives_round_trip(spark, sf01):
    # Made-up pages: null, empty, shared and repeated ones.
    long = "é" * 600
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", long), (3, "u", long), (4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (None, "u", long)]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    for pages in (made, spark.read.parquet(f"{sf01}/pages.parquet"), made.limit(0)):
        path = tempfile.mkdtemp(prefix="archives-") + "/new"
        warc.write_archives(pages, path)
        truth = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
        largest = defaultdict(int)
        for i, payload in truth:
            largest[payload] = max(largest[payload], i or 0)
        expected = []
        for i, payload in truth:
            revisit = len(payload) >= 1000 and largest[payload] != i
            expected.append((str(i), len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", largest[payload] if revisit else None))
        found = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_record_is_found_by_its_frame(spark, sf01):
    path = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(spark.read.parquet(f"{sf01}/pages.parquet"), path)
    bundle = bytes(spark.read.format("binaryFile").load(path).first()["content"])
    index = warc.read_index(bundle)
    for name in list(index)[:5]:
        headers, payload = warc.parse(warc.read_record(bundle, name))
        assert headers["WARC-Record-ID"] == name
        assert headers["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == len(index)


def test_records_have_the_required_headers(spark):
    # Made-up pages; two of them share a payload.
    pages = spark.createDataFrame([(1, "http://a/", "x" * 2000), (2, "http://b/", "x" * 2000), (2, "http://b/", "x" * 2000), (3, None, None)], "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="archives-") + "/new"
    warc.write_archives(pages.coalesce(1), path)
    found = []
    for file in spark.read.format("binaryFile").load(path).collect():
        bundle = bytes(file["content"])
        found += [warc.parse(warc.read_record(bundle, name)) for name in warc.read_index(bundle)]
    assert len(found) == 4
    responses = {h["WARC-Record-ID"]: h for h, _ in found if h["WARC-Type"] == "response"}
    for headers, payload in found:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= headers.keys()
        assert datetime.fromisoformat(headers["WARC-Date"]).tzinfo
        if headers["WARC-Type"] == "revisit":
            assert headers["WARC-Profile"].endswith("identical-payload-digest") and not payload
            assert responses[headers["WARC-Refers-To"]]["X-Page-ID"] == "2"


def test_neighbours_recall(spark, sf01):
    vectors = spark.read.parquet(f"{sf01}/embeddings.parquet")
    known = {r.vec_id: np.array(r.embedding) for r in vectors.collect()}
    ids = np.array(sorted(known))
    table = np.array([known[i] for i in ids])
    found, hits, asked = defaultdict(list), 0, 0
    for r in neighbours.embedding_neighbours(spark, sf01).orderBy("query_id", "rank").collect():
        assert r.score == np.sqrt(((known[r.query_id] - known[r.vec_id]) ** 2).sum()) or abs(r.score - np.linalg.norm(known[r.query_id] - known[r.vec_id])) < 1e-12
        found[r.query_id].append((r.score, r.vec_id))
    for query in ids[ids % 100 == 0]:
        distance = np.linalg.norm(table - known[query], axis=1)
        nearest = [i for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        assert found[query] == sorted(found[query])
        assert len(found[query]) == 10
        hits, asked = hits + len(set(nearest) & {i for _, i in found[query]}), asked + 10
    assert hits / asked >= 0.9


def test_neighbours_of_odd_vectors(spark):
    # Made-up vectors: equal ones, and some that take no part.
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(100, [0.0, 0.0]), (200, None), (300, [float("nan"), 1.0]), (400, [None, 1.0]), (500, [0.0, 1.0]), (600, [1.0]), (700, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == list(range(1, 11))
    assert [r.vec_id for r in found if r.query_id == 500] == list(range(10))
    assert {r.query_id for r in found} == {0, 500}
    few = vectors.where("vec_id in (0, 1, 500)")
    assert [r.vec_id for r in neighbours.nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [1, 500]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_every_speaker_is_assistant_once(spark):
    # Made-up chat turns.
    rows = [(1, 0, "ann", "hi"), (1, 1, "bob", "hello"), (1, 1, "bob", "hello"), (1, 70, None, None), (None, None, "eve", "x")]
    found = {(r.conv_id, r.speaker, r.block): r for r in chat.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, s, 0) for s in ("ann", "bob", "unknown")} | {(None, "eve", 0)}
    bob = found[1, "bob", 0]
    assert bob.text == "<|user ann|>\nhi\n<|assistant|>\nhello\n<|user unknown|>\n\n"
    assert [bob.text[m.start : m.start + m.length] for m in bob["mask"]] == ["hello"]
    assert [m["mask"] for m in bob.messages] == [False, True, False]


def test_perspectives_of_all_conversations(spark, sf01):
    table = spark.read.parquet(f"{sf01}/conversations.parquet")
    said = defaultdict(set)
    for r in table.collect():
        said[r.conv_id].add((r.turn, r.role or "unknown", r.text or ""))
    for most, found in ((1000, chat.conversation_perspectives(spark, sf01)), (3, chat.perspectives(table, 3))):
        expected = {}
        for conv, turns in said.items():
            order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
            for at in range(0, len(order), most):
                for speaker in {t[1] for t in order}:
                    text, mask = "", []
                    for _, role, words in order[at : at + most]:
                        text += "<|assistant|>\n" if role == speaker else f"<|user {role}|>\n"
                        mask += [(len(text), len(words))] * (role == speaker)
                        text += words + "\n"
                    expected[conv, speaker, at // most] = text, mask
        assert {(r.conv_id, r.speaker, r.block): (r.text, [tuple(m) for m in r["mask"]]) for r in found.collect()} == expected
    assert chat.perspectives(table.limit(0)).count() == 0
