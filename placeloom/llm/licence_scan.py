"""Licence notices in texts, found by patience alignment with templates.

A template and a stretch of text are aligned on the words that occur once in
both: the longest run of them in the same order holds, and the gaps between
are aligned in the same way, since words may be unique there that are not so
in the whole. Coverage is the part of the template's words that found a place.
Sibling licences share most words, so the few that tell them apart, such as
Lesser, ND or a version, must be the same in both whatever the coverage. SPDX
tags name their licence themselves.

A notice that covers a template well enough must hold one of any few of its
words. The longest of them say where in a text alignment is worth trying.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from math import ceil
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
VERSION_REST = re.compile(r"(?:\.\d+)*")
TELLING = re.compile(r"library(?= general)|(?!library)[^\W\d_]+|\d+(?:\.\d+)*")
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+](?:[ \t]*\)|[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+])*)",
                      re.IGNORECASE | re.ASCII)
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Words that tell licences apart, after what each of them says.
SAYS = {
    "apache": "apache", "artistic": "artistic", "boost": "boost", "bsd": "bsd", "isc": "isc", "mit": "mit",
    "mozilla": "mozilla", "mpl": "mozilla", "eclipse": "eclipse", "epl": "eclipse",
    "cc": "cc", "commons": "cc", "creativecommons": "cc",
    "general": "gpl", "gpl": "gpl", "gplv": "gpl", "lgpl": "gpl lesser", "lgplv": "gpl lesser", "agpl": "gpl affero", "agplv": "gpl affero",
    "lesser": "lesser", "library": "lesser", "affero": "affero",
    "nc": "nc", "noncommercial": "nc", "commercial": "nc", "sa": "sa", "sharealike": "sa", "alike": "sa",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivative": "nd", "derivatives": "nd", "derivs": "nd",
    "advertising": "advertising", "endorse": "endorse",
}


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of equal words, both rising."""
    pairs, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if ours[w] == 1 == theirs[w]}
        anchors = rising([(place[w], i) for i, w in enumerate(template[c:d], c) if w in place])
        if anchors:
            corners = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(corners, corners[1:], strict=False)]
            pairs += anchors
    return sorted(pairs)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members rise, by patience sorting."""
    tops, piles, before = [], [], {}
    for pair in pairs:
        at = bisect_left(tops, pair[0])
        before[pair] = piles[at - 1] if at else None
        tops[at:at + 1], piles[at:at + 1] = [pair[0]], [pair]
    chain = [piles[-1]] if piles else []
    while chain and before[chain[-1]]:
        chain.append(before[chain[-1]])
    return chain[::-1]


class Template(NamedTuple):
    licence: str
    words: list[str]
    clues: dict[str, list[int]]  # places of the words one of which a match must hold
    says: set[str]
    versions: set[str]


def told(text: str) -> tuple[set[str], set[str]]:
    """What the telling words of a lower-cased text say, and its numbers without a final .0."""
    found = TELLING.findall(text)
    return ({x for w in found if w in SAYS for x in SAYS[w].split()},
            {re.sub(r"(\.0)+$", "", w) for w in found if w[0].isdigit()})


def known_templates() -> list[tuple[str, str]]:
    """(licence, notice) of the notices that come with the library."""
    files = (f for f in resources.files("placeloom.llm").joinpath("licences").iterdir() if f.name.endswith(".txt"))
    notices = [(f.name.removesuffix(".txt"), part) for f in files for part in f.read_text(encoding="utf-8").split("\n--\n")]
    return sorted(x for name, part in notices for x in (
        [(f"{name}-{v}", part.replace("{}", v)) for v in CC_VERSIONS] if "{}" in part else [(name, part)]))


def prepared(templates: list[tuple[str, str]], least: float) -> list[Template]:
    out = []
    for licence, notice in templates:
        words = WORD.findall(notice.lower())
        spared = len(words) - ceil(least * len(words))  # words that a match may lack
        clues: dict[str, list[int]] = {}
        for i in sorted(range(len(words)), key=lambda i: (-len(words[i]), i))[:spared + 1]:
            clues.setdefault(words[i], []).append(i)
        out.append(Template(licence, words, clues, *told(notice.lower())))
    return out


def notices(text: str, templates: list[Template], least: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, start, end) of the notices in a text, which don't overlap."""
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b] for a, b in spans]
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    said = {x for w in places for x in SAYS.get(w.rstrip("0123456789"), "").split()}
    found = []
    for n, template in enumerate(templates):
        if not template.says <= said:
            continue
        size = len(template.words)
        slack = size // 4 + 1
        starts = sorted({at - i for word, own in template.clues.items() for at in places.get(word, ()) for i in own})
        last = None
        for start in starts:
            if last is not None and start - last < slack // 2:
                continue  # the stretch tried last holds all but the edge of this one
            last = start
            begin = max(0, start - slack)
            pairs = align(words[begin:start + size + slack], template.words)
            if pairs and len(pairs) >= least * size:
                a, b = spans[begin + pairs[0][0]][0], spans[begin + pairs[-1][0]][1]
                says, versions = told(text[a:VERSION_REST.match(text, b).end()])
                if says == template.says and (versions == template.versions or not template.versions):
                    found.append((-len(pairs), -len(pairs) / size, n, a, b))
    best: list[tuple[str, float, int, int]] = []
    for _, coverage, n, a, b in sorted(found):
        if all(b <= c or d <= a for _, _, c, d in best):
            best.append((templates[n].licence, -coverage, a, b))
    return sorted(best, key=lambda x: x[2])


def tags(text: str) -> list[tuple[str, float, int, int]]:
    """(licence, 1.0, start, end) of the SPDX tags in a text, with places in the lower-cased text."""
    return [(own[1], 1.0, *low.span()) for own, low in zip(SPDX_TAG.finditer(text), SPDX_TAG.finditer(text.lower()), strict=False)]


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice: key, licence, coverage, start, end, notice.

    A notice covers at least the part `least` of a template's words, and agrees
    with it in the words that tell licences apart; where several templates
    match, the one with most words in the text is named, and the better covered
    of equal ones. An SPDX tag is a notice of the licence or the expression that
    it names, also with templates of your own. start and end are places in the lower-cased text,
    whose words the column `notice` holds. templates: (licence, notice) pairs,
    by default the common ones that come with the library. Documents without a
    notice, null and empty ones among them, give no row. Rows that repeat a
    key are searched each. Other columns are not read.
    """
    wanted = prepared(known_templates() if templates is None else templates, least)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = ahocorasick.Automaton()
        for n, template in enumerate(wanted):
            for clue in template.clues:
                finder.add_word(clue, finder.get(clue, frozenset()) | {n})
        finder.make_automaton()
        for batch in batches:
            found = []
            for doc, text in zip(batch.doc, batch.text, strict=True):
                tagged = tags(text or "")
                text = (text or "").lower()
                hit = frozenset().union(*(n for _, n in finder.iter(text)))
                aligned = notices(text, [wanted[n] for n in sorted(hit)], least) if hit else []
                found += [(doc, *x, text[x[2]:x[3]]) for x in sorted(tagged + aligned, key=lambda x: x[2])]
            yield pd.DataFrame(found, columns=["doc", "licence", "coverage", "start", "end", "notice"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc {kind}, licence string, coverage double, start long, end long, notice string"
                            ).withColumnRenamed("doc", key)
