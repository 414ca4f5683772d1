"""Licenses of files by their notices and by the license files of the directories above them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.operators.lookup import broadcast_if_small

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, {version}. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for "
    "more details. You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
)


def _gnu(name: str, version: str) -> dict[str, tuple[str, ...]]:
    later = f"either version {version} of the License, or (at your option) any later version"
    return {
        "only": (f"This work is licensed under the GNU {name}, version {version}.", GNU_HEADER.format(name=name, version=f"version {version} of the License")),
        "or-later": (f"This work is licensed under the GNU {name}, version {version} or later.", GNU_HEADER.format(name=name, version=later)),
    }


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return (f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")


#: Usual wordings of notices and standard headers, by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "ISC": ("Licensed under the ISC License.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
} | {
    f"{short}-{version if '.' in version else version + '.0'}-{kind}": texts
    for short, name, version in (
        ("GPL", "General Public License", "2"), ("GPL", "General Public License", "3"), ("LGPL", "Lesser General Public License", "2.1"),
        ("LGPL", "Lesser General Public License", "3"), ("AGPL", "Affero General Public License", "3"))
    for kind, texts in _gnu(name, version).items()
}
#: Full license texts, in files named by SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: A passage without one of these words is no notice.
NOTICE = r"(?i)licen[cs]|permission is hereby|permission to use|redistribution and use|copyright|spdx|public domain"
#: LICENSE, LICENSE.md, LICENSE-APACHE, COPYING.LESSER and the like, but no program such as license.py.
LICENSE_FILE = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_](\w|-|\.(?=\d))+)?"
    r"(\.(te?xt|md|markdown|rst|adoc|html?|lesser|lib|(apache|mit|bsd|isc|mpl|cc|[al]?gpl)[\w.-]*))?$"
)
#: Least cosine of a notice with a template.
SIMILARITY = 0.7
#: Runs of up to this many paragraphs are compared at every length, longer ones at lengths a tenth apart.
PARAGRAPHS = 12
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
#: Titles of license texts that differ from others of their family in a few words only.
GNU_TITLE = re.compile(r"\W*GNU (AFFERO |LESSER )?GENERAL PUBLIC LICENSE\W+Version (\d)(\.\d)?", re.I)
CC_TITLE = re.compile(r"\W*(?:Creative Commons )?(?:Legal Code )?Attribution((?:-(?:NonCommercial|ShareAlike|NoDerivatives|NoDerivs))*) (\d\.\d)", re.I)
COMMENT = re.compile(r"[ \t]*(?:/\*+|\*+/|\*+|//+|#+|--+|;+|%+|<!--|-->|\"{3}|'{3}|dnl\b|REM\b)")
COPYRIGHT = re.compile(r"(?im)^\W*(?:copyright\b(?=.*(?:\d{4}|\(c\)|©|<))|\(c\)|©|<copyright|all rights reserved).*$")


def _terms(text: str) -> Counter[str]:
    return Counter(t for t in re.split(r"[^a-z0-9.]+|\.(?=[^a-z0-9]|$)", text.lower()) if t)


class Matcher:
    """Templates and full license texts, ready for comparison with passages.

    A passage matches by the cosine of its term counts with those of a template, weighted by how
    rare a term is among the templates; terms of none weigh as little as those of all. The numbers
    in a notice, such as the version, must be in the passage too. Lines of copyright don't count.
    """

    def __init__(self, templates: Mapping[str, tuple[str, ...]], texts: Mapping[str, str]):
        known = sorted([(name, t, True) for name, wordings in templates.items() for t in wordings] + [(name, t, False) for name, t in texts.items()])
        counts = [_terms(COPYRIGHT.sub("", text)) for _, text, _ in known]
        self.names = [name for name, _, _ in known]
        self.numbers = [{t for t in c if notice and t[0].isdigit()} for c, (_, _, notice) in zip(counts, known, strict=True)]
        seen = Counter(t for c in counts for t in c)
        self.rows = {t: i for i, t in enumerate(seen)}
        self.rarity = np.array([1 + math.log((len(known) + 1) / (n + 1)) for n in seen.values()])
        self.weights = np.zeros((len(seen), len(known)))
        for column, c in enumerate(counts):
            for t, n in c.items():
                self.weights[self.rows[t], column] = n * self.rarity[self.rows[t]]
        self.weights /= np.maximum(np.linalg.norm(self.weights, axis=0), 1e-9)
        longest = max((len(_paragraphs(text)) for _, text, _ in known), default=0)
        self.lengths = list(range(1, PARAGRAPHS + 1))  # paragraphs that a header or a license inside a file may span
        while self.lengths[-1] < longest:
            self.lengths.append(math.ceil(1.1 * self.lengths[-1]))

    def best(self, terms: Counter[str]) -> tuple[float, str] | None:
        """(similarity, license) of the closest template, ties to the first license by name."""
        rows = [self.rows[t] for t in terms if t in self.rows]
        if not rows:
            return None
        own = np.array([terms[t] for t in terms if t in self.rows]) * self.rarity[rows]
        norm = math.sqrt(own @ own + sum(n * n for t, n in terms.items() if t not in self.rows))
        cosines = own @ self.weights[rows] / norm
        for i in np.argsort(-cosines.round(9), kind="stable"):
            if cosines[i] < SIMILARITY:
                return None
            if self.numbers[i] <= terms.keys():
                return min(1.0, float(cosines[i])), self.names[i]
        return None

    def license_of(self, text: str, whole: bool) -> tuple[float, str] | None:
        """(similarity, license) of a text, which is a license file if whole is set.

        SPDX tags and, in license files, titles decide by name. Otherwise the widest passages that
        match do: the whole license file, then headers of one or more paragraphs, sentences and lines.
        """
        if tag := TAG.search(text):
            return 1.0, _current(tag[1])
        if whole:
            if title := _title(text):
                return 1.0, title
            if found := self.best(_terms(COPYRIGHT.sub("", _plain(text)))):
                return found
        paragraphs = _paragraphs(text)
        starts = [i for i, p in enumerate(paragraphs) if re.search(NOTICE, p)]
        counts = {j: _terms(COPYRIGHT.sub("", paragraphs[j])) for i in starts for j in range(i, min(i + self.lengths[-1], len(paragraphs)))}
        found, end = [], 0
        for i in starts:
            if i + PARAGRAPHS < end:
                continue  # well inside a longer match
            terms: Counter[str] = Counter()
            before = i
            for length in self.lengths:
                for j in range(before, min(i + length, len(paragraphs))):
                    terms.update(counts[j])
                before = i + length
                if match := self.best(terms):
                    found.append(match)
                    end = max(end, before)
                if before >= len(paragraphs):
                    break
        if not found:
            parts = {s for i in starts for s in [*re.split(r"(?<=[.!?])\s+(?=[A-Z])", paragraphs[i]), *paragraphs[i].split("\n")] if re.search(NOTICE, s)}
            found = [match for s in parts if (match := self.best(_terms(s)))]
        return min(found, key=lambda m: (-m[0], m[1]), default=None)


def _current(expression: str) -> str:
    """An SPDX expression with the present names of the GNU licenses."""
    expression = re.sub(r"\b([AL]?GPL-\d\.\d)\+", r"\1-or-later", expression)
    return re.sub(r"\b([AL]?GPL-\d\.\d)(?![\w.+-])", r"\1-only", expression)


def _title(text: str) -> str | None:
    start = re.sub(r"\s+", " ", text[:400])
    if m := GNU_TITLE.match(start):
        return f"{(m[1] or ' ')[0].upper().strip()}GPL-{m[2]}{m[3] or '.0'}-only"
    if m := CC_TITLE.match(start):
        codes = {"noncommercial": "-NC", "sharealike": "-SA", "noderivatives": "-ND", "noderivs": "-ND"}
        return f"CC-BY{''.join(codes[c] for c in m[1].lower().split('-')[1:])}-{m[2]}"
    return None


def _plain(text: str) -> str:
    return "\n".join(COMMENT.sub("", line, count=1) if COMMENT.match(line) else line for line in text.splitlines())


def _paragraphs(text: str) -> list[str]:
    """Runs of lines without their comment marks; blank lines, and changes between comment and code, part them."""
    found, before = [[]], None
    for line in text.splitlines():
        mark = COMMENT.match(line)
        line = line[mark.end() :] if mark else line
        if not line.strip(" \t*/#-=") or bool(mark) != before:
            found.append([])
        if line.strip(" \t*/#-="):
            found[-1].append(line)
        before = bool(mark)
    return ["\n".join(p) for p in found if p]


def _matched(matcher: Matcher):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.license_of(t, whole) if t else None for t, whole in zip(batch.column("text").to_pylist(), batch.column("whole").to_pylist(), strict=True)]
            own = pa.array([f and {"similarity": f[0], "license": f[1]} for f in found], pa.struct([("similarity", pa.float64()), ("license", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("path"), batch.column("whole"), own], ["doc_id", "path", "whole", "own"])

    return run


def file_licenses(files: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Return (doc_id, path, license, origin, similarity) for each row of files (doc_id, path, text, ...).

    A file's own notice decides (origin "notice"): an SPDX tag, a header or a sentence like one of
    the templates, or the text of a license. A file without one takes the license of the license
    file in its directory or the nearest directory above (origin "directory"), which is NULL if that
    file's text is of no known license. License files are named LICENSE, COPYING or UNLICENSE, also
    with a license's name or a text file's ending behind. Others get NULL. Of several license files in a directory, the best match
    counts, then the last license by name. Files with a NULL path have no directory; NULL and empty
    texts have no notice. Rows that repeat a path are files of their own.
    """
    matcher = Matcher(templates, {p.stem: p.read_text(encoding="utf-8") for p in sorted(TEXTS.glob("*.txt"))})
    whole = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    rows = files.select("doc_id", "path", whole.alias("whole"), F.when(whole | F.col("text").rlike(NOTICE), F.col("text")).alias("text"))
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("doc_id", "path")}
    rows = rows.mapInArrow(_matched(matcher), f"doc_id {kinds['doc_id']}, path {kinds['path']}, whole boolean, own struct<similarity:double,license:string>").checkpoint()
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    given = F.struct(F.col("own.similarity").alias("similarity"), F.col("own.license").alias("license"))  # never NULL: unknown licenses count too
    above = rows.where("whole").select(folder.alias("above"), given.alias("given")).groupBy("above").agg(F.max("given").alias("given"))
    folders = rows.select(folder.alias("folder")).where("folder IS NOT NULL").distinct()
    steps = F.split("folder", "/")
    parents = folders.select("folder", F.explode(F.sequence(F.lit(0), F.when(F.col("folder") == "", 0).otherwise(F.size(steps)))).alias("depth"))
    parents = parents.withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
    inherited = parents.join(broadcast_if_small(above, 100_000), "above").groupBy("folder").agg(F.max_by("given", "depth").alias("given"))
    result = rows.withColumn("folder", folder).join(broadcast_if_small(inherited, 100_000), "folder", "left")
    chosen = F.coalesce("own", "given")
    return result.select(
        "doc_id", "path", chosen["license"].alias("license"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("given").isNotNull(), "directory").alias("origin"),
        chosen["similarity"].alias("similarity"))
