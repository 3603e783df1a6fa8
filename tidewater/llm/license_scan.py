"""License notices by conditional compression.

Around every mention of licensing a block of words is compressed, once alone and once with each license's
template as raw zstandard dictionary. The templates are ranked by how much they save. A license's own text
is compared word by word if it saves enough: a few words may be changed, missing or added, which is
reported, but not in its name. Short notices save only some bytes; they are confirmed by the exact name
after words such as "licensed under", after "License:" or on a line of its own. Of several that are confirmed the one
with most agreeing words wins, then the one that saves most. The same wording with another version is another license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_BSD_CONDITIONS = (f"{_BSD}: <...> Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer. <...> Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_GNU = ("free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by "
        "the Free Software Foundation, either version {{}} of the License",
        "free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by "
        "the Free Software Foundation, version {{}}")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Licenses by SPDX identifier, without a version where they have several: versions, names, and longer wording of their own.
#: ``{}`` stands for the version, ``<...>`` for up to thirty words of any kind.
LICENSES = {
    "MIT": ((), ("MIT License", "MIT"), (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",)),
    "ISC": ((), ("ISC License", "ISC"), (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted")),
    "BSD": ((), ("BSD License",), (_BSD,)),
    "BSD-2-Clause": ((), ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause"),
                     (f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED",)),
    "BSD-3-Clause": ((), ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD 3-Clause"),
                     (f"{_BSD_CONDITIONS} <...> may be used to endorse or promote products derived from this software",)),
    "BSD-4-Clause": ((), ("BSD 4-Clause License", "4-Clause BSD License", "Original BSD License", "BSD 4-Clause"),
                     (f"{_BSD_CONDITIONS} <...> All advertising materials mentioning features or use of this software",)),
    "Apache": (("1.0", "1.1", "2.0"), ("Apache License", "Apache"), (
        "Licensed under the Apache License, Version {} (the \"License\"); you may not use this file except in compliance with the License.",)),
    "GPL": (("1.0", "2.0", "3.0"), ("GNU General Public License", "GNU GPL", "GPL"), tuple(t.format("") for t in _GNU)),
    "LGPL": (("2.0", "2.1", "3.0"), ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"),
             tuple(t.format(kind) for t in _GNU for kind in ("Lesser", "Library"))),
    "AGPL": (("1.0", "3.0"), ("GNU Affero General Public License", "GNU AGPL", "AGPL"), tuple(t.format("Affero") for t in _GNU)),
    "MPL": (("1.0", "1.1", "2.0"), ("Mozilla Public License", "MPL"), (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}",
        "subject to the terms of the Mozilla Public License, v. {}", "subject to the Mozilla Public License Version {}")),
    "EPL": (("1.0", "2.0"), ("Eclipse Public License", "EPL"), ()),
    "CC0": (("1.0",), ("CC0", "Creative Commons Zero", "Creative Commons CC0"), ("CC0 {} Universal",)),
    **{short: (_CC_VERSIONS, (short.replace("-", " ", 1), f"Creative Commons {name}"),
               (f"This work is licensed under a Creative Commons {name} {{}} International License",))
       for short, name in (("CC-BY", "Attribution"), ("CC-BY-SA", "Attribution-ShareAlike"), ("CC-BY-ND", "Attribution-NoDerivatives"),
                           ("CC-BY-NC", "Attribution-NonCommercial"), ("CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}


class Template(NamedTuple):
    """What the notices of a license look like: its usual short ones, or one longer wording of its own."""

    license: str
    versions: tuple[str, ...]
    names: tuple[tuple[str, ...], ...]
    wording: tuple[str, ...]
    raw: str


class Words(NamedTuple):
    """The words of a text that count for its wording, with their places; ``None`` once they belong to a notice."""

    text: str
    words: list[str | None]
    starts: list[int]
    ends: list[int]


GAP, VERSION = "<...>", "{}"
#: Texts without any of these have no notice.
MENTIONS = ("licens", "licenc", "copyright", "redistribut", r"permission (?:is|to use)\b", "deal in the software", "gpl", r"cc\W+by", "cc0", "creative commons",
            r"under\W+(?:the\W+)?(?:terms of\W+)?(?:the\W+)?(?:mit|isc|apache|mpl|epl|bsd)\b")
_MENTION = re.compile("|".join(MENTIONS))
_PART = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W0-9_]+|<\.\.\.>|\{\}")
_ALIKE = {"licence": "license", "licenced": "licensed"}
_IGNORED = ("the", "a", "an", "version", "v")
#: What leads up to a license's name in a short notice.
_INTRODUCED = re.compile(
    r"(?:(?:this work is\W+)?(?:licen[sc]ed|released|distributed|published|available|provided|covered)\W+)?\bunder\W+(?:the\W+)?"
    r"(?:terms(?: and conditions)? of\W+)?(?:(?:the|an?)\W+)?$|(?:\bspdx-)?\blicen[sc]e(?:-identifier)?[\"']?\s*[:=]\W*(?:the\W+)?$")
_HEADING = re.compile(r"(?:^|\n)[^\w\n]*(?:the\s+)?$")
_NUMBERED = re.compile(r"[\s,(#*/;-]*(?:(?:version|v)\b\.?\s*|v)?([0-9]+(?:\.[0-9]+)*)(?![0-9])")
_LINE_END = re.compile(r"[^\w\n]*(?:\n|$)|,\s+[a-z0-9 ]+(?:\n|$)")

#: Words on each side of a mention that are compressed with it, for short notices and for longer wording.
SHORT_REACH, LONG_REACH = 12, 120
#: Share of its own size that a longer wording has to save before it is compared word by word.
LEAST_SAVING = 0.3
#: One word in so many may differ from a longer wording.
WORDS_A_DIFFERENCE = 8
#: Words that a ``<...>`` in a wording may stand for.
GAP_WORDS = 30


def words_of(text: str) -> Words:
    """Lower-cased words and numbers; articles and the word "version" do not count, "2" and "2.0" are the same."""
    lowered = text.lower() if len(text.lower()) == len(text) else re.sub("[A-Z]", lambda m: m.group().lower(), text)
    out = Words(lowered, [], [], [])
    for m in _PART.finditer(lowered):
        word = m.group()
        if word not in _IGNORED:
            if word[0].isdecimal():
                word = re.sub(r"(?:\.0+)+$", "", word)
            elif word[-1] == "v" and lowered[m.end():m.end() + 1].isdecimal():
                word = word[:-1]  # as in GPLv3
            out.words.append(_ALIKE.get(word, word))
            out.starts.append(m.start())
            out.ends.append(m.end())
    return out


def _templates() -> tuple[Template, ...]:
    made = []
    for license, (versions, names, own) in LICENSES.items():
        called = tuple(sorted((tuple(words_of(n).words) for n in names), key=len, reverse=True))
        usual = " ".join(f"{lead} {' '.join(n)}" for n in called for lead in ("license", "spdx license identifier", "licensed under", "released under", "under terms of"))
        made.append(Template(license, versions, called, (), usual))
        made += [Template(license, versions, called, tuple(w), " ".join(x for x in w if x not in (GAP, VERSION))) for w in (words_of(t).words for t in own)]
    return tuple(made)


TEMPLATES = _templates()


@lru_cache(maxsize=1024)
def _compressor(template: str | None) -> zstandard.ZstdCompressor:
    if template is None:
        return zstandard.ZstdCompressor(level=9)
    raw = zstandard.ZstdCompressionDict(template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(level=9)
    return zstandard.ZstdCompressor(level=9, dict_data=raw)


@lru_cache(maxsize=1024)
def _own_size(template: str) -> int:
    return len(_compressor(None).compress(template.encode()))


def ranked_templates(block: str, templates: tuple[Template, ...]) -> list[tuple[int, Template]]:
    """The templates by the bytes that each saves in the block's compressed size, best first."""
    raw = block.encode()
    alone = len(_compressor(None).compress(raw))
    return sorted(((alone - len(_compressor(t.raw).compress(raw)), t) for t in templates), key=lambda s: -s[0])


def aligned(wording: tuple[str, ...], words: list[str | None], fixed: frozenset[str]) -> tuple[int, int, list[tuple[str, str]]]:
    """Where ``wording`` fits ``words`` with the fewest changes: begin, end and the pairs (wanted, found) that differ.

    A changed ``fixed`` word counts a hundredfold. The version's place takes any number and is in the list too.
    """
    n = len(words)
    place = np.arange(n + 1)
    found = np.array([w or "" for w in words], object)
    number = np.array([w[:1].isdecimal() for w in found], bool)
    cost = [np.zeros(n + 1, np.int64)]
    for word in wording:
        above = cost[-1]
        if word == GAP:
            row = above.copy()
            for k in range(1, min(GAP_WORDS, n) + 1):
                np.minimum(row[k:], above[:n + 1 - k], out=row[k:])
        else:
            change = 100 if word in fixed or word == VERSION else 1
            row = above + change
            np.minimum(row[1:], above[:-1] + np.where(number if word == VERSION else found == word, 0, change), out=row[1:])
            row = np.minimum.accumulate(row - place) + place
        cost.append(row)
    j = end = int(cost[-1].argmin())
    differences = []
    for i in range(len(wording), 0, -1):
        word, above = wording[i - 1], cost[i - 1]
        if word == GAP:
            j -= next(k for k in range(j + 1) if above[j - k] == cost[i][j])
            continue
        change = 100 if word in fixed or word == VERSION else 1
        while True:
            same = j > 0 and (number[j - 1] if word == VERSION else found[j - 1] == word)
            if j and cost[i][j] == above[j - 1] + (0 if same else change):
                j -= 1
                if not same or word == VERSION:
                    differences.append((word, found[j]))
                break
            if cost[i][j] == above[j] + change:
                differences.append((word, ""))
                break
            j -= 1
            differences.append(("", found[j]))
    return j, end, differences[::-1]


class Notice(NamedTuple):
    license: str
    first: int
    last: int
    start: int
    end: int
    differences: list[str]
    template: Template


def _versioned(template: Template, version: str) -> tuple[str, list[str]]:
    """The license with its version; one that does not exist is a difference."""
    if not template.versions or not version:
        return template.license, []
    known = next((v for v in template.versions if re.sub(r"(?:\.0+)+$", "", v) == version), None)
    return (f"{template.license}-{known}", []) if known else (template.license, [f"{template.versions[-1]} -> {version}"])


def confirm_wording(text: Words, begin: int, end: int, template: Template) -> Notice | None:
    """The place in a block that has a template's longer wording, if few enough words differ."""
    fixed = frozenset(w for name in template.names for w in name if w in template.wording)
    first, last, changes = aligned(template.wording, text.words[begin:end], fixed)
    version = next((b for a, b in changes if a == VERSION), "")
    changes = [(a, b) for a, b in changes if a != VERSION]
    if first == last or len(changes) > len(template.wording) // WORDS_A_DIFFERENCE or any(a in fixed for a, _ in changes):
        return None
    license, other = _versioned(template, version)
    first, last = begin + first, begin + last
    return Notice(license, first, last, text.starts[first], text.ends[last - 1], [*(f"{a} -> {b}".strip() for a, b in changes), *other], template)


def confirm_name(text: Words, begin: int, end: int, template: Template) -> Notice | None:
    """The first place in a block where a template's name is introduced as the license or stands on a line of its own."""
    for first in range(begin, end):
        for name in template.names:
            last = first + len(name)
            if text.words[first] != name[0] or tuple(text.words[first:last]) != name:
                continue
            start, stop = text.starts[first], text.ends[last - 1]
            if text.text[stop - 1] == "v" and name[-1][-1] != "v":
                stop -= 1
            numbered = _NUMBERED.match(text.text, stop) if template.versions else None
            version = re.sub(r"(?:\.0+)+$", "", numbered[1]) if numbered else ""
            stop = numbered.end() if numbered else stop
            before = text.text[max(0, start - 80):start]
            lead = _INTRODUCED.search(before)
            heading = "license" in name and _HEADING.search(before if start <= 80 else f"x{before}") and _LINE_END.match(text.text, stop)
            if (lead or heading) and not re.match(r"-?[^\W0-9]", re.sub(r"^-(?:only|or-later)\b", "", text.text[stop:stop + 10])):
                license, other = _versioned(template, version)
                start -= len(before) - lead.start() if lead else 0
                while last < len(text.words) and text.ends[last] <= stop:
                    last += 1
                while first and text.starts[first - 1] >= start:
                    first -= 1
                return Notice(license, first, last, start, stop, other, template)
    return None


def _blocks(mentions: list[int], n: int, reach: int) -> Iterator[tuple[int, int]]:
    """Ranges of words around mentions; near mentions share one."""
    at = 0
    while at < len(mentions):
        first = last = mentions[at]
        while at < len(mentions) and mentions[at] <= first + reach:
            last = mentions[at]
            at += 1
        yield max(0, first - reach), min(n, last + reach + 1)


def scan_text(text: str, templates: tuple[Template, ...] = TEMPLATES) -> list[tuple[str, int, int, float, list[str]]]:
    """All notices: license, start and end in code points, share of the notice's compressed size saved, and changed words."""
    words = words_of(text)
    mentions = sorted({int(np.searchsorted(words.ends, m.start(), "right")) for m in _MENTION.finditer(words.text)}) if words.words else []
    found: list[Notice] = []
    for long, reach, confirm in ((True, LONG_REACH, confirm_wording), (False, SHORT_REACH, confirm_name)):
        own = tuple(t for t in templates if bool(t.wording) == long)
        open_mentions = [m for m in mentions if m < len(words.words) and words.words[m] is not None]
        for begin, end in _blocks(open_mentions, len(words.words), reach):
            while True:  # ends when nothing more is confirmed; what is found leaves the block
                ranked = ranked_templates(" ".join(w for w in words.words[begin:end] if w), own)
                likely = [(s, t) for s, t in ranked if not long or s >= LEAST_SAVING * _own_size(t.raw)]
                confirmed = [(n.last - n.first - 4 * len(n.differences), s, n) for s, t in likely if (n := confirm(words, begin, end, t))]
                if not confirmed:
                    break
                best = max(confirmed, key=lambda c: c[:2])[2]
                found.append(best)
                words.words[best.first:best.last] = [None] * (best.last - best.first)
    return [(n.license, n.start, n.end, saving(text[n.start:n.end], n.template), n.differences) for n in sorted(found, key=lambda n: n.start)]


def saving(notice: str, template: Template) -> float:
    """Share of a notice's compressed size that a template saves."""
    raw = " ".join(words_of(notice).words).encode()
    return round(1 - len(_compressor(template.raw).compress(raw)) / len(_compressor(None).compress(raw)), 4)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per license notice: the key, ``license``, ``start``, ``end``, ``notice``, ``saving`` and ``differences``.

    Only texts that mention licensing leave the JVM. Null, empty and unlicensed texts give no row;
    repeated rows give repeated notices.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for i, value in enumerate(batch.column(1).to_pylist()):
                for name, a, b, saving, differences in scan_text(value, templates):
                    keys.append(i)
                    rows.append((name, a, b, value[a:b], saving, differences))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keys, pa.int64())), *(pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True))],
                [key, "license", "start", "end", "notice", "saving", "differences"])

    mentions = F.lower(text).rlike("|".join(MENTIONS))
    return docs.select(key, text).where(mentions).mapInArrow(
        scan, f"`{key}` {kind}, license string, start int, end int, notice string, saving double, differences array<string>")
