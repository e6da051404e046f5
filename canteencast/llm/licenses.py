"""License notices in texts, found by conditional compression.

A sentence that may be a notice is compressed on its own and once more with each known license
text as a raw zstandard dictionary.  What a license text helps most is most likely taken from it.  In that
order the licenses are compared word by word with the sentence; the one with the fewest differences
wins, if they are few and touch neither its name nor its version.

Freely worded notices and short titles are confirmed by the license's whole name instead.  A sentence may run
over several lines, and sentences of one license that follow each other are one notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import text_slices

#: Part of a sentence's words that may differ from the license text.
MAX_DIFFERENCE = 0.25
#: Least part of the compressed size that the license text must save.
MIN_SAVING = 0.3
MIN_WORDS = 4
QUOTED_WORDS = 8
#: A license's name after one of these words, fillers aside, puts something under the license.
_GRANTING = frozenset("under license licence licensed".split())
_FILLERS = frozenset("a an and conditions of terms the".split())
#: Telling words that stand in many other texts too.
_COMMON = frozenset("mit isc general lesser attribution".split())

_GRANTS = ["Licensed under {}", "Released under {}", "This work is licensed under {}", "This project is released under {}",
           "This software is distributed under the terms of {}", "Available under {}"]
#: By license: names in notices, words that tell it from its relatives, and wording of its own.
LICENSES = {
    "Apache-2.0": (
        ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"], "apache 2 0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied."),
    "MIT": (
        ["the MIT License", "the MIT license (MIT)", "MIT"], "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    "BSD-3-Clause": (
        ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"], "bsd 3",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."),
    "BSD-2-Clause": (["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"], "bsd 2", ""),
    "ISC": (
        ["the ISC License", "ISC"], "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    **{f"GPL-{v}.0": (
        [f"the GNU General Public License, version {v}", f"the GNU General Public License v{v}.0", f"the GNU GPL v{v}"], f"gpl general {v} v{v}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        f"License as published by the Free Software Foundation, either version {v} of the License, or (at your option) any "
        "later version.") for v in (2, 3)},
    **{f"LGPL-{v}": (
        [f"the GNU Lesser General Public License, version {short}", f"the GNU Lesser General Public License v{v}", f"the GNU LGPL v{short}"],
        f"lgpl lesser {short} v{short}",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        f"License as published by the Free Software Foundation, either version {short} of the License, or (at your option) any "
        "later version.") for v, short in (("2.1", "2.1"), ("3.0", "3"))},
    "AGPL-3.0": (["the GNU Affero General Public License, version 3", "the GNU AGPL v3"], "agpl affero 3 v3", ""),
    "MPL-2.0": (
        ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "MPL-2.0"], "mozilla mpl 2 0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    **{f"CC-{kind.upper()}-{v}": (
        [f"CC {kind.upper()} {v}", f"CC-{kind.upper()}-{v}", f"a Creative Commons {name} {v} {scope} License"], f"{kind.replace('-', ' ')} {v} {name.lower()}", "")
       for v, scope in (("3.0", "Unported"), ("4.0", "International")) for kind, name in (("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"),
                          ("by-nd", "Attribution-NoDerivatives"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"))},
    "CC0-1.0": (["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"], "cc0 1 0", ""),
    "Unlicense": (["the Unlicense"], "unlicense", "This is free and unencumbered software released into the public domain."),
}


def plain(text: str) -> list[str]:
    """Lower-case words and numbers."""
    return re.findall(r"[^\W_]+", text.lower())


def whole_notices(name: str) -> list[str]:
    """Sentences and lines that name a license in full."""
    names, _, wording = LICENSES[name]
    bare = [re.sub("^(?:the|a) ", "", n) for n in names]
    ids = [name, *([f"{name}-only", f"{name}-or-later"] if "GPL" in name else [])]
    return [*(g.format(n) for g in [*_GRANTS, "License: {}"] for n in {*names, *bare}), *(f"SPDX-License-Identifier: {i}" for i in ids),
            *(title for b in bare if len(plain(b)) > 1 for title in (b, f"The {b}")), *(w for w in re.split(r"(?<!\bv)[.]\s", wording) if w)]


def _hint() -> str:
    """Pattern of the words without which no sentence is compared; each whole notice has some of them."""
    telling = {w for _, words, _ in LICENSES.values() for w in plain(words) if len(w) > 2 and w.isalnum() and w not in _COMMON}
    phrases = ["licen[sc]e", "copyright", "permission is hereby", "public domain", "without warranty", "redistribution and use", *sorted(telling)]
    phrases += [r"\W+".join(plain(n)) for names, *_ in LICENSES.values() for n in names if len(plain(n)) > 1]
    hint = rf"(?i:{'|'.join(phrases)})|\b(?:MIT|ISC)\b"
    rest = {r"\W+".join(plain(s)[:MIN_WORDS]) for name in LICENSES for s in whole_notices(name) if not re.search(hint, s)}
    return "|".join([hint, *(f"(?i:{start})" for start in sorted(rest))])


_HINT = _hint()


class LicenseTexts:
    """Wording, telling words and compressor of each license."""

    def __init__(self, licenses: dict[str, tuple[list[str], str, str]]):
        self.alone = zstandard.ZstdCompressor(level=19)
        self.known = {}
        for name, (names, telling, wording) in licenses.items():
            sentences = [plain(s) for s in [*(g.format(n) for g in _GRANTS for n in names), *re.split(r"[.;:]\s", wording)] if s]
            raw = zstandard.ZstdCompressionDict(" ".join(sum(sentences, [])).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known[name] = (sentences, {*plain(telling)}, zstandard.ZstdCompressor(level=19, dict_data=raw))
        owners: dict[tuple[str, ...], set[str]] = {}
        for name in licenses:
            for notice in whole_notices(name):
                owners.setdefault(tuple(plain(notice)), set()).add(name)
        self.whole = {words: min(names) for words, names in owners.items() if len(names) == 1}
        self.names = {name: {tuple(words) for n in names if len(words := plain(re.sub("^(?:the|a) ", "", n))) > 1}
                      for name, (names, *_) in licenses.items()}
        self.telling = set().union(*(t for _, t, _ in self.known.values()))

    def savings(self, words: list[str]) -> list[tuple[float, str]]:
        """Part of the compressed size that each license text saves, largest first."""
        raw = " ".join(words).encode()
        size = len(self.alone.compress(raw))
        return sorted(((1 - len(c.compress(raw)) / size, name) for name, (_, _, c) in self.known.items()), reverse=True)

    def differences(self, words: list[str], name: str) -> tuple[list[str], list[str]]:
        """Words that only the notice has, and that only the closest sentence of the license has.

        A notice may quote a part of a sentence: what the license has before and after it doesn't count.
        """
        best = (words, [])
        for own in self.known[name][0]:
            matcher = SequenceMatcher(None, words, own, autojunk=False)
            shared = [m for m in matcher.get_matching_blocks() if m.size]
            if len(words) - sum(m.size for m in shared) >= sum(map(len, best)):
                continue
            steps, first, last = [s for s in matcher.get_opcodes() if s[0] != "equal"], shared[0].b, shared[-1].b
            found = ([w for _, a, b, _, _ in steps for w in words[a:b]],
                     [w for *_, a, b in steps if first <= a <= last for w in own[a:b]])
            best = min(best, found, key=lambda f: sum(map(len, f)))
        return best

    def grants(self, words: list[str], name: str) -> bool:
        """Whether the words put something under the license, which they name in full."""
        for own in self.names[name]:
            for at in range(1, len(words) - len(own) + 1):
                if tuple(words[at:at + len(own)]) == own:
                    before = [w for w in words[:at] if w not in _FILLERS]
                    if before and before[-1] in _GRANTING:
                        return True
        return False

    def identify(self, sentence: str, wording: bool = False) -> tuple[str, float, list[str]] | None:
        """License of a notice, the saving, and the words that differ; None if it is no known notice.

        With ``wording`` the license's name alone does not confirm it.
        """
        words, best = plain(sentence), None
        whole = self.whole.get(tuple(words))
        if whole is None and len(words) < MIN_WORDS:
            return None
        for saving, name in self.savings(words):
            if name == whole:
                return name, saving, []
            granted = not wording and self.grants(words, name)
            if whole or saving < MIN_SAVING and not granted:
                continue
            added, missing = self.differences(words, name)
            # A notice names its license or quotes a good part of its wording.
            named = self.known[name][1] & {*words} or not added and len(words) >= QUOTED_WORDS
            wrong = self.telling & {*added, *missing}
            if granted or named and not wrong and len(added) <= MAX_DIFFERENCE * len(words):
                if best is None or len(added) + len(missing) < len(best[2]):
                    best = (name, saving, added + missing)
        return best


#: A sentence goes on in the next line where that starts with a small letter, comment marks aside.
_SENTENCE = re.compile(r"[^\s](?:[^\n.]|\.(?!\s)|(?<=\bv)\.|\n[ \t]*(?:[#*/;%-]+[ \t]*)?(?=[a-z(\"]))*")


def _notices(start: int, sentence: str, known: LicenseTexts) -> list[tuple]:
    """The notice that a sentence is; else those that its single lines are."""
    if not re.search(_HINT, sentence):
        return []
    lines = [(start + m.start(), m[0]) for m in re.finditer(r"\S.*", sentence)]
    if len(lines) > 1:
        if license := known.identify(sentence, wording=True):
            return [(start, sentence, *license)]
        if found := [(at, line, *license) for at, line in lines if re.search(_HINT, line) and (license := known.identify(line))]:
            return found
    license = known.identify(sentence)
    return [(start, sentence, *license)] if license else []


def find_notices(text: str, known: LicenseTexts) -> list[tuple[int, str, str, float, list[str]]]:
    """``(place, notice, license, saving, differences)`` of each notice in a text.

    Sentences of one license with nothing but marks between them are one notice, with the largest saving of its parts.
    """
    found: list[tuple] = []
    for match in _SENTENCE.finditer(text):
        for place, notice, license, saving, differences in _notices(match.start(), match[0], known):
            if found:
                first, earlier, same, most, others = found[-1]
                if same == license and not plain(text[first + len(earlier):place]):
                    found[-1] = (first, text[first:place + len(notice)], license, max(most, saving), others + differences)
                    continue
            found.append((place, notice, license, saving, differences))
    return found


_NOTICE = "doc_id long, place long, notice string, license string, saving double, differences array<string>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each license notice in ``docs(doc_id, text)``.

    ``place`` counts the characters before the notice.  Texts that are null, empty or without a notice give no row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LicenseTexts(LICENSES)
        for part in text_slices(batches):
            part = part.filter(pc.match_substring_regex(part.column("text"), _HINT))
            rows = [(i, *notice) for i, text in enumerate(part.column("text").to_pylist()) for notice in find_notices(text, known)]
            if rows:
                row, *columns = zip(*rows)
                types = [pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(pa.string())]
                yield pa.record_batch([part.column("doc_id").take(pa.array(row)), *map(pa.array, columns, types)],
                                      [c.split()[0] for c in _NOTICE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _NOTICE)
