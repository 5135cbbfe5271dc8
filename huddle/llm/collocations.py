"""Collocations: word pairs and longer phrases that occur together more than their parts suggest.

Suffixes, here runs of up to ``LONGEST`` words from each word of a text, are routed by their leading
words, so that all equal ones meet in one group. A multikey three-way quicksort then sorts pointers to
them: it parts a group into suffixes whose next word is smaller than, equal to or greater than a
pivot's. The size of an equal part is the count of the phrase up to there, and a part that occurs too
rarely is abandoned at once.

Each task first sums up the equal suffixes of the texts it reads. Phrases of one, two and more words are
routed by one, two and three leading words, so that even the most frequent words fill no group alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.words import mix, slices
from huddle.session import ship_package

LONGEST = 4
LEAST = 30
TOP = 2000
GROUP_BYTES = 8_000_000
SLICE_BYTES = 4_000_000
NO_LANGUAGE = "und"
_PART = b".,;:!?\n\x0b\x0c\r"
#: Lower case; marks that part phrases become line feeds, tabs become blanks.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else 10 if b in _PART else 32 if b == 9 else b for b in range(256))


def tokens(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each word's number among them, and the number of its piece of text."""
    data = np.frombuffer(text.translate(_CLEAN), dtype=np.uint8)
    line = data == 10
    inside = np.flatnonzero(~line & (data != 32))
    first = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    piece = np.cumsum(line, dtype=np.int32)[inside[first]]
    ends = np.append(first, inside.size).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), first.size, [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), piece


def joined(words: pa.Array, numbers: np.ndarray) -> pa.Array:
    """Phrases from the columns of ``numbers``; negative ones stand for no word."""
    columns = [words.take(pa.array(c, mask=c < 0)) for c in numbers.T]
    return pc.binary_join_element_wise(*columns, b" ", null_handling="skip").cast(pa.string())


def suffixes(texts: list[str | None]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Per number of leading words: the distinct suffixes, how often each occurs, and a hash of its leading words."""
    words, ids, piece = tokens(b"\n".join((t or "").encode("utf-8", "surrogatepass") for t in texts))
    if not ids.size:
        return
    hashes = mix(np.fromiter(map(zlib.crc32, words.to_pylist()), dtype=np.uint64, count=len(words)))
    yield 1, words.cast(pa.string()), np.bincount(ids, minlength=len(words)), hashes

    longer = [np.flatnonzero(piece[k:] == piece[:-k]) for k in range(1, LONGEST)]  # starts of k + 1 words
    if not longer[0].size:
        return
    pair = np.full(ids.size, -1)
    _, at, pair[longer[0]], times = np.unique(ids[longer[0]] * len(words) + ids[longer[0] + 1], return_index=True, return_inverse=True, return_counts=True)
    start = longer[0][at]
    two = np.stack([ids[start], ids[start + 1]], axis=1)
    yield 2, joined(words, two), times, mix(hashes[two[:, 0]] * np.uint64(3) + hashes[two[:, 1]])

    start = longer[1]
    if not start.size:
        return
    whole = np.zeros(ids.size, dtype=bool)
    whole[longer[2]] = True
    rest = np.where(whole[start], pair[start + 2], times.size + ids[start + 2])
    _, at, times = np.unique(pair[start] * (times.size + len(words)) + rest, return_index=True, return_counts=True)
    start = start[at]
    last = np.where(whole[start], ids[np.minimum(start + 3, ids.size - 1)], -1)
    four = np.stack([ids[start], ids[start + 1], ids[start + 2], last], axis=1)
    lead = mix(hashes[four[:, 0]] * np.uint64(3) + hashes[four[:, 1]])
    yield 3, joined(words, four), times, mix(lead * np.uint64(3) + hashes[four[:, 2]])


def frequent(words: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All phrases that begin a suffix and occur ``least`` times or more: a suffix with it, its length, its count.

    ``words`` has a row of word numbers for each suffix, filled up with -1, and ``times`` its count. All
    parts of one step of the quicksort are split together.
    """
    rows, part, depth = np.arange(len(words)), np.zeros(len(words), dtype=np.int64), np.zeros(1, dtype=np.int64)
    found = [(rows[:0],) * 3]
    while rows.size:
        begin = np.flatnonzero(np.diff(part, prepend=-1))
        key = words[rows, depth[part]]
        pivot = key[begin + np.diff(begin, append=rows.size) // 2]
        side, weight, split = key - pivot[part], times[rows], []
        for number, chosen in enumerate((side == 0, side < 0, side > 0)):
            at = np.flatnonzero(chosen)
            count = np.bincount(part[at], weights=weight[at], minlength=depth.size).astype(np.int64)
            live = count >= least
            at = at[live[part[at]]]
            if number == 0:
                whole = np.flatnonzero(live)
                found.append((rows[at[np.searchsorted(part[at], whole)]], depth[whole] + 1, count[whole]))
                deeper = depth[part[at]] + 1
                at = at[(deeper < words.shape[1]) & (words[rows[at], np.minimum(deeper, words.shape[1] - 1)] >= 0)]
            split.append((rows[at], part[at] + number * depth.size))
        rows, part = map(np.concatenate, zip(*split, strict=True))
        begin = np.diff(part, prepend=-1) != 0
        depth = np.concatenate([depth + 1, depth, depth])[part[begin]]
        part = np.cumsum(begin) - 1
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``times`` of all phrases of up to ``LONGEST`` words that occur ``least`` times.

    A row without a phrase has the number of all words of the language.
    """
    ship_package(docs.sparkSession)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, limit=SLICE_BYTES):
            for lang in pc.unique(batch["lang"]).to_pylist():
                for lead, phrases, times, hashes in suffixes(batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()):
                    group = (hashes % np.uint64(groups)).astype(np.int64)
                    order = np.argsort(group, kind="stable")
                    number, sizes = np.unique(group, return_counts=True)
                    ends = np.cumsum(np.append(0, sizes))
                    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), phrases.take(pa.array(order))), "\n")
                    counts = np.split(times[order], ends[1:-1])
                    packed = [[pack(x.as_buffer()) for x in lines], [pack(x.tobytes()) for x in counts]]
                    columns = [pa.array([lang] * number.size), pa.array(np.full(number.size, lead)), pa.array(number)]
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, pa.binary()) for x in packed)], ["lang", "lead", "part", "phrases", "times"])

    def count(key: tuple, table: pa.Table) -> pa.Table:
        lang, lead = key[0].as_py(), key[1].as_py()
        unpack = zstandard.ZstdDecompressor().decompress
        times = np.frombuffer(b"".join(map(unpack, table["times"].to_pylist())), dtype=np.int64)
        distinct, ids, line = tokens(b"\n".join(map(unpack, table["phrases"].to_pylist())))
        words = np.full((times.size, LONGEST if lead == 3 else lead), -1)
        words[line, np.arange(line.size) - np.searchsorted(line, line)] = ids
        row, depth, found = frequent(words, times, least)
        row, depth, found = (x[depth >= lead] for x in (row, depth, found))
        texts = joined(distinct, np.where(np.arange(words.shape[1]) < depth[:, None], words[row], -1))
        columns = [texts, pa.array(depth, pa.int64()), pa.array(found, pa.int64())]
        if lead == 1:
            columns = [pa.concat_arrays([c, pa.array([x], c.type)]) for c, x in zip(columns, (None, 0, int(times.sum())), strict=True)]
        return pa.table([pa.array([lang] * len(columns[0]), pa.string()), *columns], names=["lang", "phrase", "n_words", "times"])

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    parts = texts.mapInArrow(read, "lang string, lead long, part long, phrases binary, times binary")
    return parts.groupBy("lang", "lead", "part").applyInArrow(count, "lang string, phrase string, n_words long, times long")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language (``lang``; null: ``und``) that stick together most.

    ``score`` is 2,000,000 * a / (l + r), rounded down, where a phrase occurs ``a`` times and its two parts
    ``l`` and ``r`` times, at the cut where that is least; of equal ones the earliest cut. A phrase gives way to a longer one
    that contains it and occurs at least 80 % as often. ``n`` counts the language's words. Phrases don't
    cross ``.,;:!?`` or line ends; null texts have no words.
    """
    stored = phrase_counts(docs, least).checkpoint()
    known = stored.where("phrase is not null")
    total = stored.where("phrase is null").groupBy("lang").agg(F.sum("times").alias("n"))
    several = known.where("n_words > 1").withColumnRenamed("times", "a")

    cuts = several.select("*", F.explode(F.sequence(F.lit(1), (F.col("n_words") - 1).cast("int"))).alias("k"))
    cuts = cuts.selectExpr("lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - int(n_words)) as tail")
    heads, tails = known.selectExpr("lang", "phrase as head", "times as l"), known.selectExpr("lang", "phrase as tail", "times as r")
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, int(n_words) - 1), n -> transform(sequence(1, int(n_words) - n + 1),
                      i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    longer = several.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    absorbed = F.expr("cast(100 as decimal(3)) * cast(longest as decimal(19)) >= cast(80 as decimal(3)) * cast(a as decimal(19))")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False))).select("lang", "phrase", "a", "cut.*")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
