"""Licence notices found by conditional compression.

A block that repeats a notice compresses far better when the notice is given to
the compressor as a dictionary. Around every cue word, templates are ranked by the
bytes they save. A word-by-word comparison, best template first, confirms the one that
differs in few words, none of which names a licence or version.
"""

from __future__ import annotations

import difflib
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, "
)
_LATER = "either version {} of the License, or (at your option) any later version."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _gnu(kind: str, version: str) -> dict[str, tuple[str, ...]]:
    """The notice and the headers of a GNU licence, for one version or also later ones."""
    name = {"General Public License": "GPL", "Lesser General Public License": "LGPL", "Affero General Public License": "AGPL"}[kind]
    spdx = f"{name}-{version if '.' in version else version + '.0'}"
    header = _GNU.format(kind)
    return {
        f"{spdx}-only": (
            f"This work is licensed under the GNU {kind}, version {version}.",
            f"Licensed under the GNU {kind} v{spdx.removeprefix(name + '-')}.",
            f"Licensed under the {name}v{version}.",
            f"Licensed under the {spdx}.",
            f"{header}version {version} of the License.",
        ),
        f"{spdx}-or-later": (header + _LATER.format(version),),
    }


# Creative Commons licences by their short names.
_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _commons(kind: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {kind} {version}.",
        f"Creative Commons {_COMMONS[kind]} {version} International License.",
        f"License: https://creativecommons.org/licenses/{kind.lower()}/{version}/",
    )


# Wordings by which texts name or state their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "MIT licensed.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    **_gnu("General Public License", "3"),
    **_gnu("General Public License", "2"),
    **_gnu("Lesser General Public License", "3"),
    **_gnu("Lesser General Public License", "2.1"),
    **_gnu("Affero General Public License", "3"),
    "MPL-2.0": (
        "This work is subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD-3-Clause": (
        "Released under the 3-Clause BSD License.",
        "Released under the BSD 3-Clause License.",
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "BSD-2-Clause": ("Released under the 2-Clause BSD License.", "Released under the BSD 2-Clause License.", _BSD),
    "ISC": (
        "Released under the ISC License.",
        f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "0BSD": (f"{_ISC}.",),
    **{f"CC-{kind}-{version}": _commons(kind, version) for kind in _COMMONS for version in ("3.0", "4.0")},
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "EPL-2.0": ("Made available under the terms of the Eclipse Public License 2.0.", "Licensed under the Eclipse Public License, version 2.0."),
    "EUPL-1.2": ("Licensed under the EUPL, Version 1.2.", "Licensed under the European Union Public Licence, version 1.2."),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
_CUE = re.compile(r"(?i)licen[cs]e|public\s+domain|permission\s+is\s+hereby|permission\s+to\s+use|redistribution\s+and\s+use")
_SPDX = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*")
_JOINED = re.compile(r"(?:AND|OR)\b")
_IDENTIFIER = re.compile(r"[ \t(]*(?:(?:AND|OR)[ \t(]+)?([A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)(?:[ \t]+WITH[ \t]+[A-Za-z0-9.-]+)?[ \t)]*")
_OR_LATER = re.compile(r"(?i)\W*(?:of\W+the\W+licen[cs]e\W+)?or\W+(?:\w+\W+){0,4}?later\b")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_NAME = re.compile(
    r"\d|^(?:apache|mit|gnu|gpl|lgpl|agpl|general|lesser|library|affero|mozilla|mpl|bsd|isc|cc0?|by|by-.*|eclipse|boost|artistic|zlib|creative|commons|eupl|european|attribution.*)$"
)
_BEFORE = 30  # words of a notice before its cue, at most
_BEFORE_CHARS = 600


class Template:
    """A wording with its words, the places of its cues and its compressor."""

    def __init__(self, name: str, wording: str):
        import zstandard

        given = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        given.precompute_compress(level=3)
        self.name, self.compressor = name, zstandard.ZstdCompressor(level=3, dict_data=given)
        spans = [m.span() for m in _WORD.finditer(wording)]
        self.words = [wording[a:b].lower() for a, b in spans]
        self.counts = Counter(self.words)
        cues = [next(i for i, (_, stop) in enumerate(spans) if stop > cue.start()) for cue in _CUE.finditer(wording)]
        self.cues = sorted(set(cues))[:2]  # the second is met first where the first is worded otherwise
        self.named = any(map(_NAME.search, self.words))
        self.spare = max(int(len(self.words) > 3), len(self.words) // 10)  # words that may differ

    def place(self, words: list[str], cue: int) -> tuple[int, int] | None:
        """First and last word of the notice whose cue is at ``cue``, if it is there."""
        for at in self.cues:
            first = max(0, cue - at - self.spare)
            near = words[first : cue - at + len(self.words) + self.spare]
            if (self.counts - Counter(near)).total() > self.spare:
                continue
            blocks = difflib.SequenceMatcher(None, near, self.words, autojunk=False).get_matching_blocks()[:-1]
            start, stop = blocks[0].a, blocks[-1].a + blocks[-1].size
            missing = self.words[: blocks[0].b] + self.words[blocks[-1].b + blocks[-1].size :]
            differing = len(missing)
            for one, two in zip(blocks, blocks[1:], strict=False):
                ours, theirs = self.words[one.b + one.size : two.b], near[one.a + one.size : two.a]
                missing += ours + theirs
                differing += max(len(ours), len(theirs))
            if differing <= self.spare and not (self.named and any(map(_NAME.search, missing))):
                return first + start, first + stop - 1
        return None


class LicenceScanner:
    """Ranks templates by the bytes that each saves as a compression dictionary."""

    def __init__(self, notices: dict[str, tuple[str, ...]] = NOTICES):
        import zstandard

        self.plain = zstandard.ZstdCompressor(level=3)
        self.templates = [Template(name, wording) for name, wordings in notices.items() for wording in wordings]
        self.longest = max(len(t.words) + t.spare for t in self.templates)

    def _identifiers(self, text: str, start: int, at: int) -> list[dict]:
        """The licences of an SPDX line, which names them itself."""
        found = []
        while (one := _IDENTIFIER.match(text, at)) and (not found or _JOINED.match(text, at)):
            found.append({"license": one[1], "start": start if not found else one.start(1), "end": one.end(1), "saved": 0})
            at = one.end()
        return found

    def _notice(self, text: str, cue: int, done: int) -> dict | None:
        """The notice around a cue, begun behind ``done``."""
        begin = max(done, cue - _BEFORE_CHARS)
        spans: list[tuple[int, int]] = []
        at = None
        for word in _WORD.finditer(text, begin):
            if at is None and word.end() > cue:
                spans = spans[-_BEFORE:]
                at = len(spans)
            spans.append(word.span())
            if at is not None and len(spans) > at + self.longest:
                break
        if at is None:
            return None
        words = [text[a:b].lower() for a, b in spans]
        block = text[spans[0][0] : spans[-1][1]].encode()
        alone = len(self.plain.compress(block))
        ranked = sorted(((alone - len(t.compressor.compress(block)), t) for t in self.templates), key=lambda one: -one[0])
        helpful = itertools.takewhile(lambda one: one[0] > 0, ranked)
        confirmed = next(((saved, t, place) for saved, t in helpful if (place := t.place(words, at))), None)
        if confirmed is None:
            return None
        saved, template, (first, last) = confirmed
        name, end = template.name, spans[last][1]
        if name.endswith("-only") and (later := _OR_LATER.match(text, end)):
            name, end = name.removesuffix("only") + "or-later", later.end()
        return {"license": name, "start": spans[first][0], "end": end, "saved": saved}

    def scan(self, text: str) -> list[dict]:
        found: list[dict] = []
        done = at = 0
        while cue := _CUE.search(text, at):
            at = cue.end()
            line = _SPDX.match(text, max(done, cue.start() - 5))
            more = self._identifiers(text, line.start(), line.end()) if line else [self._notice(text, cue.start(), done)]
            for notice in filter(None, more):
                found.append(notice)
                done = notice["end"]
                at = max(at, done)
        return found


def license_notices(documents: DataFrame, text: str = "text") -> DataFrame:
    """Each input row as ``doc`` with ``notices``: licence, start and end in characters,
    and bytes saved by the template (0 for an SPDX line, which names its licence). Null and empty texts have none; repeated rows
    are scanned each for itself; an empty table gives no rows."""
    rows = documents.select(F.struct("*").alias("doc"))
    schema = StructType(rows.schema.fields.copy()).add("notices", DataType.fromDDL("array<struct<license:string,start:int,end:int,saved:int>>"))
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.int32())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        for batch in batches:
            found = [scanner.scan(value) if value else [] for value in batch.column(0).field(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc", "notices"])

    return rows.mapInArrow(task, schema)
