"""License scans: identifier tags and notice phrases found by Aho-Corasick in whole texts.

``SPDX-License-Identifier:`` tags carry expressions such as ``(MIT OR Apache-2.0) AND Zlib``. A
shunting-yard parser brings them into postfix order; evaluated, they give the labels they name and
whether the terms can be met with permissive licenses alone: ``OR`` needs one side, ``AND`` both,
and ``WITH`` adds an exception, which leaves the license's answer as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from huddle.llm.words import slices
from huddle.session import ship_package

#: Phrases, as lower-case words, that each document is searched for, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "boost software license": "bsl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "this software is provided as is without any express or implied warranty": "zlib",
    "released into the public domain": "public-domain",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
}
#: Stands in most notices, open ones too, so it counts only where no license is named.
RESERVED, RESERVED_LABEL = "all rights reserved", "proprietary"
TAG = "spdx license identifier"
PERMISSIVE = re.compile(r"(?:mit|apache|bsd|isc|zlib|bsl|cc0|public-domain|unlicense|0bsd)(?![a-z])|cc-by(?:-\d.*)?$")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: Letters in lower case, digits and all bytes beyond ASCII stay; anything else parts words.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\n\r]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")


def postfix(expression: str) -> list[str]:
    """The expression in postfix order, in lower case. It ends before the first token that can't follow; open brackets close there."""
    out: list[str] = []
    stack: list[str] = []
    operand = True  # what may come next
    for token in (t.lower() for t in _TOKEN.findall(expression)):
        if operand and token == "(":
            stack.append(token)
        elif operand and token not in PRECEDENCE and token != ")":
            out.append(token)
            operand = False
        elif not operand and token in PRECEDENCE:
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[token]:
                out.append(stack.pop())
            stack.append(token)
            operand = True
        elif not operand and token == ")" and "(" in stack:
            while (top := stack.pop()) != "(":
                out.append(top)
        else:
            break
    if operand and stack and stack[-1] in PRECEDENCE:  # nothing followed the last operator
        stack.pop()
    return out + [t for t in reversed(stack) if t != "("]


def evaluate(tokens: list[str]) -> tuple[set[str], bool] | None:
    """The license names of a postfix expression, and whether permissive ones suffice; None if it is empty."""
    stack: list[tuple[set[str], bool]] = []
    for token in tokens:
        if token not in PRECEDENCE:
            stack.append(({token}, bool(PERMISSIVE.match(token))))
            continue
        (right, y), (left, x) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, x))
            continue
        small, large = sorted((left, right), key=len)
        large |= small
        stack.append((large, x and y if token == "and" else x or y))
    return stack[-1] if stack else None


def automaton() -> ahocorasick.Automaton:
    """Finds each phrase where its words stand between blanks."""
    found = ahocorasick.Automaton()
    for base, phrases in ((True, BASE_PHRASES), (False, NOTICE_PHRASES | {TAG: "", RESERVED: RESERVED_LABEL})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase), base, label))
    found.make_automaton()
    return found


def scan(text: str | None, search: ahocorasick.Automaton) -> tuple:
    """Words, places of base phrases, their first and last word, base labels, all labels, score, permissive."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_CLEAN).split()
    plain = f" {b' '.join(words).decode('latin-1')} "
    base: list[tuple[int, str]] = []  # where a phrase starts, and its label
    notices: dict[int, tuple[int, str]] = {}  # of those that start in one place, the longest
    tagged = False
    for end, (length, is_base, label) in search.iter(plain):
        if is_base:
            base.append((end - length - 1, label))
        elif label:
            notices[end - length] = length, label  # a longer one ends, and comes, later
        else:
            tagged = True
    found = {label for _, label in base} | {label for _, label in notices.values()}
    expressions = [x for x in map(evaluate, map(postfix, set(_TAGGED.findall(text)))) if x] if tagged else []
    labels = found.union(*(names for names, _ in expressions))
    if labels != {RESERVED_LABEL}:
        found.discard(RESERVED_LABEL)
        labels.discard(RESERVED_LABEL)
    score = 1.0 if expressions else 0.9 if base else 0.8 if labels else 0.0
    permissive = all(map(PERMISSIVE.match, found)) and all(allowed for _, allowed in expressions) if labels else None
    starts: list[int] = []
    if base:
        blanks = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), dtype=np.uint8) == 32)
        starts = np.searchsorted(blanks, [at for at, _ in base]).tolist()
    joined = [",".join(sorted(x)) for x in ({label for _, label in base}, labels)]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), *joined, score, permissive


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), in one pass without a shuffle.

    ``labels`` and ``base_labels`` are sorted, distinct and comma-joined, empty if none is found;
    ``score`` is 1 for a tag, 0.9 or 0.8 for phrases and 0 for nothing. ``permissive`` is null where
    nothing is found. A null text counts as empty.
    """

    ship_package(docs.sparkSession)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton()
        for part in slices(batches):
            rows = [scan(t, search) for t in part["text"].to_pylist()]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
