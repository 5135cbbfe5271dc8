"""Text operators against plain single-machine versions, on made-up rows and on the small tables."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.llm import language, licenses, mixing, packing, pseudonyms, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: null, empty, blank, repeated, near copies, very long, and odd characters.
BASE = " ".join(f"w{i}" for i in range(80))
TEXTS = [
    None, "", " \n\t ", "one", "one", "One", "two words", BASE, BASE.upper(), BASE + " tail", BASE.replace("w40", "x"),
    "a a a a a a", "é ü ß\nline\nline\nline", "x" * 5000, " ".join(["long"] * 30_000), "Under the MIT license <|endoftext|> it's 12.5!?,",
    "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: (MIT OR GPL-2.0) AND Zlib WITH x", "tab\x1cchar ab. ab.. a!, ",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, BASE, "en", "s1", 1, "clash")], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


def plain_classes(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j : j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    by_shingle, parent = defaultdict(list), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        common = Counter(j for s in own for j in by_shingle[s])
        for j, k in common.items():
            if 100 * k >= percent * (len(own) + len(sets[j]) - k):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in own:
            by_shingle[s].append(i)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def plain_measures(text):
    words = WORDS.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        lines += bool(WORDS.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated)


def test_quality_measures(docs, odd):
    for table in (odd, docs):
        for r in quality_rules.measured(table).collect():
            assert tuple(r[m] for m in quality_rules.MEASURES[:5]) == plain_measures(r.text)


def test_quality_verdicts_keep_good_documents(spark, sf01):
    rows = quality_rules.quality_verdicts(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    assert np.mean(good) >= 0.97
    assert not any(r.kept for r in rows if r.base_failed)


def test_certified_cutoffs_hold_the_risk(spark):
    assert quality_rules.binomial_tail(2, 5, 0.5) == pytest.approx(0.5)
    names = ", ".join(f"{m} long" for m in quality_rules.MEASURES)
    rows = [(i, None, 100, 500, 150 if i % 100 == 0 else 0, 0, 0, 10, 0) for i in range(3000)]
    table = spark.createDataFrame(rows, f"doc_id long, lang string, {names}")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)], "doc_id long, quality int")
    cuts = quality_rules.certified_cutoffs(table, labels)[None]
    assert cuts["symbols"] == 0.3  # the next one rejects 1 %, over the rule's share of the risk
    assert cuts["capitals"] == quality_rules.CUTOFFS[-1]
    assert quality_rules.certified_cutoffs(table, labels.limit(0)) == {}


def test_junk_is_rejected_in_small_strata(spark):
    # Made-up measures: 230 good documents a language, some with repeated lines, and junk full of symbols.
    names = ", ".join(f"{m} long" for m in quality_rules.MEASURES)
    good = [(i, f"l{i % 4}", 100, 500, 0, 3 if i < 40 else 0, 0, 10, 9) for i in range(920)]
    junk = [(1000 + i, f"l{i % 4}", 100, 500, 60, 0, 0, 10, 9) for i in range(40)]
    table = spark.createDataFrame(good + junk, f"doc_id long, lang string, {names}")
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id long, quality int")
    kept = table.where(quality_rules.verdict(quality_rules.certified_cutoffs(table, labels)))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in good}


def test_joint_cutoffs_rarely_break_the_risk():
    # Made-up shares: each rule's cutoffs reject more and more good documents, in all over the risk.
    drawn = np.random.default_rng(5)
    lost = np.linspace(0, 0.03, len(quality_rules.CUTOFFS))
    broken = 0
    for _ in range(300):
        passed = np.searchsorted(lost, drawn.random((2000, len(quality_rules.RULES))), side="right")
        cuts = quality_rules.strictest(passed, np.ones(2000, dtype=int), 0.02, 0.05)
        broken += 1 - np.prod([1 - lost[quality_rules.CUTOFFS.index(c)] for c in cuts.values()]) > 0.02
    assert broken <= 0.05 * 300


def test_license_scan(docs, odd):
    clean = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for table in (odd, docs):
        texts = [(r.doc_id, r.text) for r in table.collect()]
        rows = licenses.license_scan(table).collect()
        for (doc, text), r in zip(texts, rows, strict=True):
            words = clean.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
            places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
            starts = [i for i, _ in places]
            assert (r.doc_id, r.n_words, r.n_base) == (doc, len(words), len(places))
            assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
            assert r.base_labels == ",".join(sorted({x for _, x in places}))
            assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_license_expressions():
    tokens = licenses.postfix("(MIT OR GPL-2.0) AND GPL-3.0 WITH Classpath-exception-2.0")
    assert tokens == ["mit", "gpl-2.0", "or", "gpl-3.0", "classpath-exception-2.0", "with", "and"]
    assert licenses.evaluate(tokens) == ({"mit", "gpl-2.0", "gpl-3.0"}, False)
    assert licenses.evaluate(licenses.postfix("GPL-2.0 OR MIT AND Zlib")) == ({"gpl-2.0", "mit", "zlib"}, True)
    for broken in ("", "AND", "( OR", ")", "MIT OR", "((MIT", "MIT Apache-2.0", "MIT OR )"):
        licenses.evaluate(licenses.postfix(broken))
    assert licenses.evaluate(licenses.postfix("MIT OR")) == ({"mit"}, True)


def test_notices_of_open_licenses(spark):
    search = licenses.automaton()
    # Made-up notices.
    bsd = "Copyright X. All rights reserved. Redistribution and use in source and binary forms, with or without"
    assert licenses.scan(bsd, search)[5:] == ("bsd", 0.8, True)
    assert licenses.scan("(c) X. All rights reserved.", search)[5:] == ("proprietary", 0.8, False)
    assert licenses.scan("Creative Commons Attribution-NonCommercial 4.0", search)[5:] == ("cc-by-nc", 0.8, False)
    assert licenses.scan("All rights reserved. SPDX-License-Identifier: MIT", search)[5:] == ("mit", 1.0, True)
    many = "SPDX-License-Identifier: MIT OR x\nUnder the MIT license. " * 20_000
    begun = time.monotonic()
    words, places, first, last, *_ = licenses.scan(many, search)
    assert (words, places, first, last) == (200_000, 20_000, 6, 199_996)
    assert time.monotonic() - begun < 2
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_scan(empty).count() == 0


def test_every_letter_before_a_full_stop():
    from tokenizers import Tokenizer

    path = packing.tokenizer_file(os.environ["TOKENIZER_DIR"])
    known, own = Tokenizer.from_file(path), packing.WordEncoder(path)
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x3400 <= c <= 0x9FFF and not 0xAC00 <= c <= 0xD7A3 and c < 0x1E000]
    words = [f"ab{letter}{mark}" for letter in letters for mark in ".,"]
    for word, expected in zip(words, known.encode_batch(words, add_special_tokens=False), strict=True):
        assert own.encode(word).tolist() == expected.ids, word


def test_packing_round_trip(docs, odd):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file(os.environ["TOKENIZER_DIR"])
    known = Tokenizer.from_file(path)
    for table in (odd.where("doc_id is not null").dropDuplicates(["doc_id"]), docs):
        pieces, sequences, total = defaultdict(list), defaultdict(list), 0
        for r in packing.packed(table, path).collect():
            pieces[r.doc_id].append(r)
            sequences[r.sequence_id].append((r.offset, r.length))
        for r in table.collect():
            got = sorted(pieces.pop(r.doc_id), key=lambda p: p.start)
            ids = [i for p in got for i in p.ids]
            assert ids == [*known.encode(r.text or "", add_special_tokens=False).ids, packing.END]
            assert [p.start for p in got] == list(np.cumsum([0] + [p.length for p in got])[:-1])
            assert {p.doc_tokens for p in got} == {len(ids)}
            total += len(ids)
        assert not pieces
        for parts in sequences.values():
            parts.sort()
            assert [o for o, _ in parts] == list(np.cumsum([0] + [n for _, n in parts])[:-1])
            assert sum(n for _, n in parts) <= packing.CAPACITY
        assert len(sequences) <= total / packing.CAPACITY + table.rdd.getNumPartitions() + 1


def test_checksums(odd):
    path = packing.tokenizer_file(os.environ["TOKENIZER_DIR"])
    expected = sorted((r.sequence_id, r.offset, zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())) for r in packing.packed(odd, path).collect())
    assert sorted((r.sequence_id, r.offset, r.ids_crc32) for r in packing.packed(odd, path, checksums=True).collect()) == expected
    assert packing.packed(odd.limit(0), path).count() == 0


def test_assign_balances_cost():
    lengths = [int(x) for x in np.random.default_rng(0).integers(1, 900, 2000)]
    cost, used = Counter(), Counter()
    for _, _, n, s, _ in packing.assign(lengths):
        cost[s] += n + packing.QUADRATIC * n * n
        used[s] += n
    assert sum(packing.CAPACITY - u for u in used.values()) < packing.CAPACITY
    assert np.std(list(cost.values())) < 0.06 * np.mean(list(cost.values()))


def test_a_document_that_fits_stays_whole():
    # The only sequence with room for the last document costs more than 40 others.
    lengths = [900, *[499] * 80, 90]
    assert len(packing.assign(lengths, capacity=1000, quadratic=1.0)) == len(lengths)


def test_rare_languages_are_learned(spark):
    # Made-up texts: one language has 3 of 20,003 rows.
    table = spark.range(20_003).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.when(F.col("id") < 3, "rare").when(F.col("id") % 2 == 0, "a").otherwise("b").alias("lang"))
    values, languages = language.training_sample(table, 400)
    counts = Counter(languages)
    assert len(values) == sum(counts.values()) <= 400
    assert counts["rare"] == 3
    assert min(counts["a"], counts["b"]) > 150


def test_languages_held_out(spark, sf01, odd):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf01).where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.93
    model = language.fit(*language.training_sample(spark.read.parquet(f"{sf01}/documents.parquet")))
    found = {r.doc_id: r for r in language.predicted(odd, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    signs = odd.sparkSession.createDataFrame([(1, "½ ² 12"), (2, "½ a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.predicted(signs, model, ["doc_id"]).orderBy("doc_id").collect()] == [True, False]
    assert language.codewords(9).shape[0] == 9


def test_mixture_meets_targets(spark, sf01, odd):
    for table in (spark.read.parquet(f"{sf01}/documents.parquet"), odd):
        rows = [r for r in mixing.copies(table).collect() for _ in range(r.repeats)]
        assert len(rows) == table.count()
        by_source = defaultdict(list)
        for r in rows:
            by_source[r.source].append(r)
            assert 0 <= r.copies <= 3
        assert sum(group[0].target for group in by_source.values()) == pytest.approx(sum(r.size for r in rows))
        for group in by_source.values():
            assert group[0].source_size == sum(r.size for r in group)
            assert abs(sum(r.copies * r.size for r in group) - group[0].target) <= max(r.size for r in group) + len(group) / 50 + 1
        again = sorted((str(r.doc_id), r.copies) for r in mixing.copies(table).collect() for _ in range(r.repeats))
        assert again == sorted((str(r.doc_id), r.copies) for r in rows)
        assert mixing.mixed(table).count() == sum(r.copies for r in rows)
    assert mixing.mixed(odd.limit(0)).count() == 0


def test_source_targets_share_the_excess(spark):
    rows = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 89)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert targets == {"a": pytest.approx(83.5), "b": 3.0, "c": 30.0, None: pytest.approx(83.5)}


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    values = ["4111 1111 1111 1111", "4736962573099581", "+1 (487) 555-7209", "2021-02-28", "190.137.223.204", "an.na.34@mail7.example.com", "269b1cea0846965f2d3ecb5cdb87c0edc7a7a587", "078-05-1120"]
    texts = [f"Start {v} and {v}. Version 2.0, 3 of 12; end" for v in values] + [None, "", "no value", " ".join(values)]
    rows = pseudonyms.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    joined = rows[-1].text
    for value, row in zip(values, rows, strict=False):
        first, second = re.fullmatch(r"Start (.+) and (.+)\. Version 2\.0, 3 of 12; end", row.text).groups()
        assert first == second != value
        assert first in joined
        assert value not in row.text
        assert row.n_values == 2
        if "@" not in value and "b1c" not in value and "190" not in value:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value)
    digits = [int(c) for c in re.findall(r"\d", rows[0].text)[:16]]
    assert (sum(digits[1::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[::2])) % 10 == 0
    assert [(r.text, r.n_values) for r in rows[8:11]] == [(None, 0), ("", 0), ("no value", 0)]


def test_only_valid_numbers_and_dates_are_replaced(spark):
    # Made-up numbers: wrong check digits, a day that does not exist, and a test card number beside others.
    plain = ["Order 1421201075424982.", "ISBN 978-3-16-148410-0", "at 1700000000001 ms", "on 2021-02-31", "1234 5678 9012 3456 7890 1234"]
    card = "4111 1111 1111 1111"
    beside = [f"{card} 12 items", f"12 {card}", f"123 45 {card}", f"7 2021-02-28 {card}", f"2021-02-31 {card} 4736962573099581"]
    table = spark.createDataFrame(list(enumerate(plain + beside)), "doc_id long, text string")
    rows = pseudonyms.pseudonymised(table, "k").orderBy("doc_id").collect()
    assert [(r.text, r.n_values) for r in rows[: len(plain)]] == [(t, 0) for t in plain]
    assert [r.n_values for r in rows[len(plain) :]] == [1, 1, 1, 2, 2]
    for before, row in zip(beside, rows[len(plain) :], strict=True):
        assert "1111 1111" not in row.text
        assert re.sub(r"\d", "9", row.text) == re.sub(r"\d", "9", before)


def test_pseudonyms_of_other_countries(spark):
    # Made-up personal data.
    values = ["12.03.1985", "12/03/1985", "25-12-1999", "12/25/1999", "+33 1 23 45 67 89", "+34 612 34 56 78", "+49 (0)30 1234567", "josé.núñez@example.org", "é.müller@example.org"]
    table = spark.createDataFrame([(i, f"Le {v}, 3 fois.") for i, v in enumerate([*values, "31.02.2021", "3.12.5"])], "doc_id long, text string")
    rows = pseudonyms.pseudonymised(table, "k").orderBy("doc_id").collect()
    assert [r.n_values for r in rows] == [1] * len(values) + [0, 0]
    for value, row in zip(values, rows, strict=False):
        new = re.fullmatch(r"Le (.+), 3 fois\.", row.text)[1]
        assert new != value
        if "@" in value:
            assert re.fullmatch(r"user\.\w{16}@example\.com", new)
        else:
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)
            assert value[0] != "+" or new[:3] == value[:3]


def test_pseudonyms_of_long_texts(spark):
    # Made-up texts: a number table, a dotted string that looks like a mail address, and a megabyte of numbers.
    drawn = np.random.default_rng(4)
    table = "\n".join(" ".join(map(str, row)) for row in drawn.integers(100, 1000, (4000, 8)))
    fours = "\n".join(" ".join(map(str, row)) for row in drawn.integers(1000, 10000, (4000, 8)))
    texts = [table, fours, "a@b" + ".c" * 50_000, " ".join(map(str, drawn.integers(10, 10**6, 150_000)))]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, found long")
    begun = time.monotonic()
    found = pseudonyms.pseudonymised(rows, "k").orderBy("doc_id").collect()
    assert time.monotonic() - begun < 60
    assert [r.text == t for r, t in zip(found, texts, strict=True)] == [True, True, False, True]
    assert re.fullmatch(r"user\.\w{16}@example\.com", found[2].text)
    assert [r.found for r in found] == [0, 1, 2, 3]
    assert pseudonyms.pseudonymised(rows.limit(0), "k").count() == 0


def test_a_secret_key_is_drawn(spark):
    assert pseudonyms.secret_key(spark) != pseudonyms.secret_key(spark)


def test_permutation_is_one_to_one(spark):
    rows = spark.range(10_000).select(pseudonyms._permuted_digits(F.lpad(F.col("id").cast("string"), 4, F.lit("0")), "k", "t").alias("p"))
    assert rows.distinct().count() == 10_000
    days = spark.range(73049).select(pseudonyms._date(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string"), "k").alias("p"))
    assert days.where("p between '1900-01-01' and '2099-12-31'").distinct().count() == 73049
