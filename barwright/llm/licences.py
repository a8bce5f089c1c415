"""Licence statements in texts: notice phrases and identifier tags.

One Aho-Corasick automaton finds all phrases and the identifier tag in a pass
over the words.  The expression behind a tag (``MIT OR (Apache-2.0 AND
GPL-2.0-only WITH Classpath-exception-2.0)``) is put into postfix order by the
shunting-yard method and evaluated to the strictness of its obligations.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves, and their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further notice phrases, as words in lower case.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

# Strictness of each label's obligations: 0 none, 1 no reuse.
STRICTNESS = {
    "public-domain": 0.05, "cc0": 0.05, "mit": 0.2, "bsd": 0.2, "apache": 0.25, "cc-by": 0.25,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9, "proprietary": 1.0, "other": 0.5,
}

TAG = "spdx license identifier"
_TAGGED = re.compile(r"SPDX-License-Identifier:[\x20\t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TERMS = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}

# Every byte that may stand in a word, A-Z as a-z; all others become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                    else 32 for b in range(256))

FOUND = ("struct<n_words:long,places:array<struct<label:string,word:long,base:boolean>>,"
         "expressions:array<struct<text:string,labels:array<string>,strictness:double>>>")
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()),
                                   ("base", pa.bool_())]))),
    ("expressions", pa.list_(pa.struct([("text", pa.string()), ("labels", pa.list_(pa.string())),
                                        ("strictness", pa.float64())])))])


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrases, base in ((NOTICE_PHRASES, False), (BASE_PHRASES, True)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (label, phrase.count(" ") + 2, base))
    automaton.add_word(f" {TAG} ", (None, 0, False))
    automaton.make_automaton()
    return automaton


def label_of(identifier: str) -> str:
    """The label of a licence identifier such as ``GPL-2.0-or-later``."""
    name = identifier.lower()
    return next((label for label in sorted(STRICTNESS, key=len, reverse=True)
                 if name == label or name.startswith(label + "-")), "other")


def postfix(expression: str) -> list[str] | None:
    """The terms of a licence expression in postfix order (``with`` binds
    tighter than ``and``, ``and`` tighter than ``or``).  The expression ends
    where two operands would follow each other, as prose after a tag does.
    None if it isn't well formed."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for term in _TERMS.findall(expression):
        word = term.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _BINDING:
                return None
            else:
                out.append(term)
                operand_next = False
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        else:
            break
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(expression: str) -> dict | None:
    """Labels and strictness of a licence expression: a choice (``or``) is as
    strict as its mildest side, a sum (``and``) as its strictest, and an
    exception (``with``) takes a quarter off.  None if it isn't well formed."""
    terms = postfix(expression)
    if terms is None:
        return None
    stack: list[tuple[float, set[str]]] = []
    for term in terms:
        operator = term.lower()
        if operator not in _BINDING:
            label = label_of(term)
            stack.append((STRICTNESS[label], {label}))
            continue
        right, left = stack.pop(), stack.pop()
        if operator == "with":
            stack.append((left[0] * 0.75, left[1]))
        else:
            pick = min if operator == "or" else max
            stack.append((pick(left[0], right[0]), left[1] | right[1]))
    strictness, labels = stack.pop()
    return {"text": expression.strip(), "labels": sorted(labels), "strictness": strictness}


def scan(text: str) -> dict:
    """All licence statements of one text."""
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places, tagged, spaces, at = [], False, 0, 0
    for end, (label, own_spaces, base) in _automaton().iter(line):  # ends ascend
        spaces += line.count(" ", at, end + 1)
        at = end + 1
        if label is None:
            tagged = True
        else:
            places.append({"label": label, "word": spaces - own_spaces, "base": base})
    expressions = []
    if tagged:
        expressions = [e for m in _TAGGED.finditer(text) if (e := evaluate(m[1]))]
    return {"n_words": len(words), "places": places, "expressions": expressions}


def find_licences(docs: DataFrame, text: str = "text", into: str = "licences") -> DataFrame:
    """Add the column ``into``: number of words, places of notice phrases (label
    and first word, counted from 0) and evaluated identifier tags of ``text``.

    A word is a run of digits, letters a-z (A-Z count as such) and characters
    beyond ASCII.  A null text has no words and no statements; a malformed
    expression counts as none; an earlier column named ``into`` is replaced.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_py() or "") for t in texts], _FOUND)

    return docs.withColumn(into, found(F.col(text)))
