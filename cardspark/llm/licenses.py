"""Licence notices in texts.

A text, and each of its lines, is normalised to plain words and compared with
licence templates by the Dice coefficient of their word pairs: twice the
shared pairs over the pairs of both.  Two sets of very different size cannot
reach the least coefficient, so a passage is compared only with templates
within that bound.  Windows of each template's length, anywhere in the text,
are compared as well, so notices within a line or over several are found.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from cardspark.sources.tables import read_table

LEAST_DICE = 0.7

_WARRANTY = (
    "IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT "
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

# Usual notices by licence, then the texts of short licences, and of long ones the file headers, titles and a passage
# of the body.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "All-Rights-Reserved": "All rights reserved.",
}
FULL_TEMPLATES = [
    *TEMPLATES.items(),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission. THIS SOFTWARE " + _WARRANTY),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
     "version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, "
     "worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works "
     "of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or "
     "Object form."),
    ("GPL-2.0", "You may copy and distribute verbatim copies of the Program's source code as you receive it, in any medium, "
     "provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of "
     "warranty; keep intact all the notices that refer to this License and to the absence of any warranty"),
    ("GPL-3.0", "All rights granted under this License are granted for the term of copyright on the Program, and are "
     "irrevocable provided the stated conditions are met. This License explicitly affirms your unlimited permission to run the "
     "unmodified Program."),
    ("LGPL-2.1", "We protect your rights with a two-step method: (1) we copyright the library, and (2) we offer you this "
     "license, which gives you legal permission to copy, distribute and/or modify the library."),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
     "the GNU General Public License, supplemented by the additional permissions listed below."),
    ("MPL-2.0", "under intellectual property rights (other than patent or trademark) Licensable by such Contributor to use, "
     "reproduce, make available, modify, display, perform, distribute, and otherwise exploit its Contributions, either on an "
     "unmodified basis, with Modifications, or as part of a Larger Work"),
    ("CC0-1.0", "A Work made available under CC0 may be protected by copyright and related or neighboring rights"),
    *((f"CC-{code}-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
       f"conditions of this Creative Commons {name} 4.0 International Public License")
      for code, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike"))),
]


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def anchor_pairs(templates: list[list[str]], least: float) -> list[str]:
    """Word pairs of which every passage that matches a template has at least one.

    A match shares at least n * least / (2 - least) of a template's n pairs, so
    all but fewer pairs than that suffice.  Pairs of long words are taken first,
    as they are rare in other texts."""
    chosen = set()
    for pairs in templates:
        needed = len(pairs) * least / (2 - least) - 1e-9
        left = sorted(set(pairs) - chosen, key=lambda p: (min(map(len, p.split())), len(p), p))
        while len(left) >= needed:
            chosen.add(left.pop())
    return sorted(chosen)


def _any_pair(pairs: list[str]) -> str:
    """A pattern that finds any of some word pairs in lower-case text."""
    words = {first: "|".join(p.split()[1] for p in both) for first, both in groupby(sorted(pairs), key=lambda p: p.split()[0])}
    # By first letter, so that most words of a text are passed over after a few comparisons.
    letters = [
        f"{letter}(?:{'|'.join(rf'{word[1:]}[^\p{{L}}\p{{N}}]++(?:{words[word]})' for word in mine)})"
        for letter, mine in groupby(sorted(words), key=lambda word: word[0])
    ]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(letters)})(?![\p{{L}}\p{{N}}])"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_licenses(
    docs: DataFrame, text: str = "text", templates: Mapping[str, str] | None = None, least: float = LEAST_DICE
) -> DataFrame:
    """Add the column ``licenses``: the licence notices of each text.

    It is an array of (license, line, dice) by line: lines count from 1, and
    line 0 is the text as a whole.  A notice within a line or over several has
    the line where it begins.  A passage counts for its most similar
    template, ties for the first by name.  A null or empty text has none, and
    a template of fewer than two words matches nothing.  ``templates`` become
    part of the query, so keep them to a few hundred.
    """
    named = sorted(FULL_TEMPLATES if templates is None else templates.items())
    known = [(name, pairs, len(_words(body)) - 1) for name, body in named if (pairs := word_pairs(body))]
    if not known:
        return docs.selectExpr("*", "cast(array() as array<struct<license string, line int, dice double>>) as licenses")
    # One literal, as thousands of small ones take long to plan.
    rows = json.dumps([
        {"license": name, "length": length, "needed": ceil(len(pairs) * least / (2 - least) - 1e-9), "pairs": pairs}
        for name, pairs, length in known
    ])
    rows = f"from_json({_sql_text(rows)}, 'array<struct<license string, length int, needed int, pairs array<string>>>')"
    all_pairs = ", ".join(_sql_text(p) for p in sorted({p for _, pairs, _ in known for p in pairs}))
    anchors = _sql_text(_any_pair(anchor_pairs([pairs for _, pairs, _ in known], least)))
    place = "struct<start int, end int, distance double, license string, line int>"
    # The texts' own columns travel in a struct, so no name can clash.
    return (
        docs.selectExpr("struct(*) as row", f"if(lower({text}) rlike {anchors}, split({text}, '\\n'), array()) as lines")
        .selectExpr(
            "row",
            r"transform(lines, x -> split(trim(regexp_replace(lower(x), '[^\\p{L}\\p{N}]+', ' ')), ' ')) as lines",
        )
        .selectExpr(
            "row",
            "lines",
            """flatten(transform(lines, (l, i) -> transform(filter(l, w -> w <> ''), w -> named_struct('word', w, 'line', i + 1)))) as words""",
        )
        .selectExpr(
            "row",
            "lines",
            """zip_with(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, greatest(size(words) - 1, 0)),
                 (a, b) -> named_struct('pair', concat(a.word, ' ', b.word), 'line', a.line)) as pairs""",
        )
        .selectExpr(
            "row",
            "lines",
            "pairs",
            f"""filter(transform(pairs, (p, i) -> named_struct('at', i + 1, 'pair', p.pair, 'line', p.line)),
                 h -> h.pair in ({all_pairs})) as hits""",
        )
        .selectExpr(
            "row",
            "lines",
            "pairs",
            f"""filter(transform(if(size(hits) > 0, {rows}, array()), t -> named_struct(
                 't', t, 'own', filter(hits, h -> array_contains(t.pairs, h.pair)))), c -> size(c.own) >= c.t.needed) as near""",
        )
        # A window is looked at only if it has as many of the template's pairs as a match needs.
        .selectExpr(
            "row",
            "lines",
            f"""filter(flatten(transform(near, c -> transform(
                 filter(c.own, (h, k) -> coalesce(get(c.own, k + c.t.needed - 1).at < h.at + c.t.length, false)),
                 h -> named_struct('start', h.at, 'end', h.at + c.t.length, 'distance',
                   1 - 2 * size(array_intersect(slice(pairs, h.at, c.t.length).pair, c.t.pairs))
                     / (size(array_distinct(slice(pairs, h.at, c.t.length).pair)) + size(c.t.pairs)),
                   'license', c.t.license, 'line', h.line)))), w -> 1 - w.distance >= {least}D) as windows""",
        )
        # Of windows that overlap, the most similar counts.
        .selectExpr(
            "row",
            "lines",
            f"""aggregate(array_sort(cast(windows as array<{place}>)), cast(array() as array<{place}>), (kept, w) -> cast(
                 if(coalesce(get(kept, size(kept) - 1).end <= w.start, true), array_append(kept, w),
                   if(w.distance < get(kept, size(kept) - 1).distance, array_append(slice(kept, 1, size(kept) - 1), w), kept))
                 as array<{place}>)) as places""",
        )
        .selectExpr("row", "places", "if(size(lines) > 1, array_prepend(lines, flatten(lines)), array_prepend(lines, array(''))) as passages")
        .selectExpr(
            "row",
            "places",
            """transform(passages, w -> array_distinct(zip_with(
                 slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1), (a, b) -> concat(a, ' ', b)))) as passages""",
        )
        .selectExpr(
            "row",
            "places",
            f"""filter(
                 transform(passages, (p, i) -> named_struct('line', i, 'size', size(p), 'pairs', filter(p, x -> x in ({all_pairs})))),
                 p -> size(p.pairs) > 0) as passages""",
        )
        .selectExpr(
            "row",
            "places",
            f"""transform(passages, p -> named_struct('line', p.line, 'best', array_min(transform(
                 filter({rows}, t -> 2 * least(p.size, size(t.pairs)) >= {least}D * (p.size + size(t.pairs))),
                 t -> named_struct(
                   'distance', 1 - 2 * size(array_intersect(p.pairs, t.pairs)) / (p.size + size(t.pairs)),
                   'license', t.license))))) as passages""",
        )
        .selectExpr(
            "row",
            "places",
            f"""coalesce(transform(
                 filter(passages, p -> 1 - p.best.distance >= {least}D),
                 p -> named_struct('license', p.best.license, 'line', p.line, 'dice', 1 - p.best.distance)), array()) as found""",
        )
        .selectExpr(
            "row.*",
            """concat(found, transform(
                 filter(coalesce(places, array()), p -> not exists(found, f -> f.line = p.line and f.license = p.license)),
                 p -> named_struct('license', p.license, 'line', p.line, 'dice', 1 - p.distance))) as licenses""",
        )
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.selectExpr(
        "doc_id", "size(licenses) as n_notices", "array_sort(array_distinct(licenses.license)) as names", "licenses"
    )
