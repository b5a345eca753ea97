"""Licence scan: which licences a text names, where, and what its licence expressions allow.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over the
words of a text.  Texts that carry an identifier tag also have their licence expression
(``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) parsed with a shunting yard.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from floodlake.session import prepare, read_table

# Notice phrases every scan looks for, as words, with the label each one gives.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# More exact notices, as words (a version "2.0" is the two words "2 0").
NOTICE_PHRASES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc0": "cc0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "all rights reserved": "all-rights-reserved",
    # First words of licence texts that do not name themselves.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

TAG = "spdx license identifier"
TAG_VALUE = re.compile(r"(?i)spdx-license-identifier:[ \t]*([A-Za-z0-9.+() \t-]+)")

# How freely a licence family lets a text be reused, from 0 (not at all) to 1; the longest
# matching prefix counts.  Licences outside the table get UNKNOWN_FREEDOM.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by": 0.9,
    "cc-by-sa": 0.6, "mpl": 0.7, "epl": 0.7, "bsl": 1.0, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2,
    "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_BONUS = 0.2

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# A-Z to a-z; every other ASCII character that is neither a letter nor a digit to a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, expressions array<string>"
)


def freedom(licence: str) -> float:
    known = [p for p in FREEDOM if licence == p or licence.startswith((p + "-", p + "+"))]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def to_postfix(expression: str) -> list[str]:
    """The expression in postfix order; raises ValueError where it is not well formed."""
    out: list[str] = []
    stack: list[str] = []
    after_operand = False
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token in PRECEDENCE:
            if not after_operand:
                raise ValueError(f"operator without a left side: {token}")
            while stack and PRECEDENCE.get(stack[-1], 0) >= PRECEDENCE[token]:
                out.append(stack.pop())
            stack.append(token)
            after_operand = False
        elif token == ")":
            while stack and stack[-1] != "(":
                out.append(stack.pop())
            if not stack or not after_operand:
                raise ValueError("unbalanced brackets")
            stack.pop()
        elif after_operand:
            raise ValueError(f"operator missing before {token}")
        elif token == "(":
            stack.append(token)
        else:
            out.append(token)
            after_operand = True
    if not after_operand or "(" in stack:
        raise ValueError("the expression is not complete")
    return out + stack[::-1]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences an expression names, and how freely it lets the text be reused.

    With ``or`` the reader picks the freer side; ``and`` binds to both, so the stricter
    one counts; ``with`` adds an exception that loosens its licence.
    """
    stack: list[tuple[set[str], float]] = []
    for token in to_postfix(expression):
        if token not in PRECEDENCE:
            stack.append(({token}, freedom(token)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left[0], min(1.0, left[1] + EXCEPTION_BONUS)))
        else:
            # The smaller set goes into the larger, so that long expressions are not copied again and again.
            small, large = sorted((left[0], right[0]), key=len)
            large |= small
            stack.append((large, (max if token == "or" else min)(left[1], right[1])))
    return stack.pop()


def automaton(base: dict[str, str], notices: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*base, *notices, TAG}:
        # UTF-8 bytes read as Latin-1, the form in which texts are searched.
        key = f" {phrase} ".encode().decode("latin-1")
        found.add_word(key, (len(key), base.get(phrase), notices.get(phrase), phrase == TAG))
    found.make_automaton()
    return found


def leading_expression(text: str) -> str:
    """The longest leading part of ``text`` that is well formed, without a full stop at its end."""
    words = re.findall(r"[()]|[^\s()]+", text)
    end = depth = 0
    after_operand = False
    for place, word in enumerate(words, 1):
        # Operators and closing brackets follow an operand; all else follows none.
        if after_operand != (word == ")" or word.lower() in PRECEDENCE) or word == ")" and not depth:
            break
        depth += (word == "(") - (word == ")")
        after_operand = word != "(" and word.lower() not in PRECEDENCE
        if after_operand and not depth and word.rstrip(".").lower() not in ("", *PRECEDENCE):
            end = place
    return " ".join(words[:end]).rstrip(".")


def tag_expressions(text: str) -> tuple[list[str], set[str], list[float]]:
    """The well-formed expressions behind identifier tags, their licences and freedoms.

    A tag's value may run on into prose, so the longest leading part that parses counts.
    """
    expressions, names, scores = [], set(), []
    for match in TAG_VALUE.finditer(text):
        if expression := leading_expression(match[1]):
            licences, score = evaluate(expression)
            expressions.append(expression)
            names |= licences
            scores.append(score)
    return expressions, names, scores


def scan_text(raw: bytes, found: ahocorasick.Automaton) -> tuple:
    words = raw.translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, scores, tagged = [], set(), set(), [], False
    for end, (length, base_label, notice, is_tag) in found.iter(joined):
        tagged |= is_tag
        if base_label:
            starts.append(end - length + 1)
            base.add(base_label)
        if notice:
            labels.add(notice)
    expressions: list[str] = []
    if tagged:
        expressions, names, scores = tag_expressions(raw.decode("utf-8", "replace"))
        labels |= names
    labels |= base
    # A more exact label of the same family decides over a general one ("cc-by-nc" over "cc-by").
    ordered = [*sorted(labels), ""]
    exact = [x for x in labels if not ordered[bisect_left(ordered, x + "-", hi=len(labels))].startswith(x + "-")]
    scores = scores or [freedom(x) for x in exact]
    first, last = (joined.count(" ", 0, at) for at in (min(starts), max(starts))) if starts else (None, None)
    return (
        len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
        min(scores, default=0.0), expressions,
    )


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base: dict[str, str] = BASE_PHRASES,
    notices: dict[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """One row per input row: ``id_col`` and the licences its whole text names.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of the ``base``
    phrases; ``labels`` also has those of the other notices and identifier tags.  ``score``
    says how freely the stated licences let the text be reused (0 where none is stated);
    several notices all bind, so the strictest counts.  A null text counts as empty;
    repeated rows each get their own result; other columns are not read.
    """
    prepare(docs.sparkSession)
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(base, notices)
        for batch in batches:
            rows = [scan_text(x or b"", found) for x in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *names])

    rows = docs.select(F.col(id_col), F.encode(text_col, "UTF-8").alias("raw"))
    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {SCHEMA}")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
