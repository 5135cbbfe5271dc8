"""Fingerprints, ranked search and collocations against plain single-machine versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from huddle.llm import collocations, fingerprints, ranking

LOWER = {c: c + 32 for c in range(65, 91)}
LINE = "The red fox; sees the red fox, and the\tRED  fox runs"
# Made-up texts: null, empty, equal, odd characters, one very long.
TEXTS = [None, "", LINE, LINE, "x", "Ünder 12 ½ thé\x0bred fox. red", "🦊 red fox", "a b " * 40_000, " \n", LINE + "!" + LINE]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i * 3 - 6, t, None if i % 3 == 0 else "en", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], (None, LINE, "fr", 0)], "doc_id long, text string, lang string, sketch long")


def test_next_and_edited_texts(spark, odd, sf01):
    for table in (odd.where("doc_id is not null").dropDuplicates(["doc_id"]), spark.read.parquet(f"{sf01}/documents.parquet"), odd.where("doc_id = 3")):
        rows = sorted((r.doc_id, r.text or "") for r in table.select("doc_id", "text").collect())
        found = {r.doc_id: r for r in fingerprints.compared_with_next(table).collect()}
        assert len(found) == len(rows)
        for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            own, other, changed = map(fingerprints.sketch, (text, following, edited))
            r = found[doc]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert (r.fingerprint, r.edited_fingerprint) == (fingerprints.written(own), fingerprints.written(changed))
            assert (r.near_edited, r.near_next) == (fingerprints.likeness(own, changed), fingerprints.likeness(own, other))


def test_fingerprints_of_repeated_rows_and_none(odd):
    assert fingerprints.compared_with_next(odd).count() == odd.count()
    assert fingerprints.compared_with_next(odd.limit(0)).count() == 0


def test_fingerprints_tell_edited_from_other_texts(spark, sf01):
    rows = fingerprints.document_fingerprints(spark, sf01).where("n_chars >= 200").collect()
    assert np.mean([r.near_edited > r.near_next for r in rows]) > 0.97
    assert 0.4 < np.mean([r.near_edited for r in rows]) < 0.7


def test_containment_of_unequal_texts(spark):
    drawn = np.random.default_rng(5)
    words = ["".join(chr(97 + c) for c in drawn.integers(0, 26, 7)) for _ in range(4000)]
    short, half = " ".join(words[:400]), " ".join([*words[:200], *words[3800:]])
    docs = spark.createDataFrame([(1, " ".join(words[:2000])), (2, " ".join(words[2000:3800])), (3, short), (4, half), (5, None)], "doc_id long, text string")
    sketches = fingerprints.sketches(docs)
    whole = fingerprints.merged(sketches.where("doc_id < 3"))
    assert whole.count() == len(set(fingerprints.sketch(" ".join(words[:2000]))) | set(fingerprints.sketch(" ".join(words[2000:3800]))))
    inside = {r.doc_id: r.inside for r in fingerprints.contained(sketches, whole).collect()}
    assert inside[3] == 1 and inside[1] == 1 and inside[5] is None
    assert inside[4] == pytest.approx(0.5, abs=0.12)


def plain_ranking(docs, items, top):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in docs]
    sizes = [c.total() for _, c in split]
    n, total, df = sum(s > 0 for s in sizes), sum(sizes), Counter(w for _, c in split for w in c)
    out = {}
    for item, text in items:
        asked = Counter(term.findall((text or "").translate(LOWER)))
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in asked}
        found = []
        for (doc, own), size in zip(split, sizes):
            m = 75 + 25 * size * n // max(total, 1)
            score = sum(k * weight[w] * (10**9 * own[w] // (1000 * own[w] + 12 * m)) for w, k in asked.items() if w in own)
            if score:
                found.append((-score, doc))
        out[item] = [(k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:top])]
    return {i: rows for i, rows in out.items() if rows}


def test_ranking_equals_a_plain_search(spark, odd, sf01, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    # Made-up queries: repeated terms and rows, nothing to find, null; ties between equal texts.
    asked = spark.createDataFrame([(1, "red RED fox"), (1, "red RED fox"), (2, "zebra"), (3, None), (4, "thé-12"), (5, "b " * 4000)], "item_id long, text string")
    for table, queries, top in ((docs, items, 20), (odd.where("doc_id is not null"), asked, 3)):
        expected = plain_ranking([(r.doc_id, r.text) for r in table.collect()], [(r.item_id, r.text) for r in queries.collect()], top)
        for size in (ranking.BLOCK_BYTES, 3000):
            monkeypatch.setattr(ranking, "BLOCK_BYTES", size)
            found = defaultdict(list)
            for r in ranking.ranked(table, queries, top).orderBy("item_id", "rank").collect():
                found[r.item_id].append((r.rank, r.doc_id, r.score))
            assert found == expected
            if table is docs:
                break
    assert ranking.ranked(odd, asked).where("doc_id is null").count() > 0
    assert ranking.ranked(odd.limit(0), asked).count() == ranking.ranked(odd, asked.limit(0)).count() == 0


def test_products_stay_exact():
    weight = np.array([ranking.EXACT * 5 // 2, 7, 9])
    tile = ranking.Tile(np.array([3, 5, 8]), np.array([0, 0, 1]), np.array([0, 2, 1]), weight, 2)
    found = ranking.scores(tile, 2, np.array([0, 0, 1]), np.array([3, 8, 5]), np.array([999_999, 13, 11]))
    assert found.tolist() == [[int(weight[0]) * 999_999 + 7 * 13, 0], [0, 9 * 11]]


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        asked = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in asked.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in asked.items():
            if p not in gone:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, odd, sf01, monkeypatch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for table, least, top, size in ((docs, 30, 2000, 8_000_000), (docs, 5, 300, 100_000), (odd, 2, 50, 200)):
        monkeypatch.setattr(collocations, "GROUP_BYTES", size)
        expected = plain_collocations([(r.lang, r.text) for r in table.collect()], least, top)
        assert sorted(map(tuple, collocations.collocations(table, least, top).collect())) == expected
        assert expected
    assert collocations.collocations(odd.limit(0)).count() == 0
