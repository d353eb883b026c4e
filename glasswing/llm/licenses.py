"""Licence scans by ordered signature rules.

A text is read as lower-case words joined by single spaces, so a signature needs
no rule for punctuation or line breaks.  A rule runs only where the keywords of its
signature occur.  Detections overlap (an LGPL title holds a GPL title); the rule of higher
priority wins and suppresses what lies inside its interval.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasswing.llm.words import pieces, utf8

# Licences: label | SPDX identifier | signature of the title, in normal words.
TITLES = """
0bsd | 0BSD | (?:zero clause bsd|bsd zero clause|0 clause bsd) license
afl | AFL-3.0 | academic free license
agpl | AGPL-3.0-only | (?:gnu )?affero general public license|agpl ?v?3
apache | Apache-2.0 | apache (?:software )?license(?: version)? 2(?: 0)?|apache 2 0 license
apache-1.1 | Apache-1.1 | apache software license(?: version)? 1 [01]
apsl | APSL-2.0 | apple public source license
artistic | Artistic-2.0 | (?:perl )?artistic license(?: 2 0)?
beerware | Beerware | beer ware license
blueoak | BlueOak-1.0.0 | blue oak model license
bsd | BSD-4-Clause | bsd (?:style )?license|berkeley software distribution license
bsd-2-clause | BSD-2-Clause | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd) license
bsd-3-clause | BSD-3-Clause | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd) license
bsl | BSL-1.0 | boost software license
busl | BUSL-1.1 | business source license
bzip2 | bzip2-1.0.6 | bzip2 license
catosl | CATOSL-1.1 | computer associates trusted open source license
cc-by | CC-BY-4.0 | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?|cc by (?:[1-4] [05]|license)
cc-by-nc | CC-BY-NC-4.0 | (?:creative commons attribution non ?commercial|cc by nc)(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by-nc-nd | CC-BY-NC-ND-4.0 | (?:creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?|cc by nc nd)(?: [1-4] [05])?
cc-by-nc-sa | CC-BY-NC-SA-4.0 | (?:creative commons attribution non ?commercial share ?alike|cc by nc sa)(?: [1-4] [05])?
cc-by-nd | CC-BY-ND-4.0 | (?:creative commons attribution no ?deriv(?:ative)?s(?: works)?|cc by nd)(?: [1-4] [05])?
cc-by-sa | CC-BY-SA-4.0 | (?:creative commons attribution share ?alike|cc by sa)(?: [1-4] [05])?
cc0 | CC0-1.0 | (?:creative commons zero|cc0)(?: 1 0)?(?: universal)?(?: license)?
cddl | CDDL-1.0 | common development and distribution license
cecill | CECILL-2.1 | cecill (?:[abc] )?(?:free software )?license(?: agreement)?
cpal | CPAL-1.0 | common public attribution license
cpl | CPL-1.0 | common public license
curl | curl | curl license
ecl | ECL-2.0 | educational community license
efl | EFL-2.0 | eiffel forum license
elastic | Elastic-2.0 | elastic license
entessa | Entessa | entessa public license
epl | EPL-2.0 | eclipse public license
eupl | EUPL-1.2 | european union public licen[cs]e
fdl | GFDL-1.3-only | (?:gnu )?free documentation license
ftl | FTL | freetype (?:project )?license
gpl | GPL-2.0-or-later | gnu (?:general public license|gpl)|gpl ?v?[123]
hpnd | HPND | historical permission notice and disclaimer
ibm-pibs | IBM-pibs | ibm powerpc initialization and boot software
icu | ICU | icu license
ijg | IJG | independent jpeg group license
imagemagick | ImageMagick | imagemagick license
intel | Intel | intel open source license
ipa | IPA | ipa font license
ipl | IPL-1.0 | ibm public license
isc | ISC | isc license|internet systems consortium license
json | JSON | json license
lgpl | LGPL-2.1-or-later | (?:gnu )?(?:lesser|library) (?:general )?public license|lgpl ?v?[23]
libpng | libpng-2.0 | (?:png reference library|libpng) license
libtiff | libtiff | libtiff license
lpl | LPL-1.02 | lucent public license
lppl | LPPL-1.3c | latex project public license
miros | MirOS | miros licen[cs]e
mit | MIT | (?:mit|expat|x11) license|mit licensed
mit-0 | MIT-0 | mit no attribution(?: license)?
motosoto | Motosoto | motosoto open source license
mpl | MPL-2.0 | mozilla public license
ms-pl | MS-PL | microsoft public license
ms-rl | MS-RL | microsoft reciprocal license
mulan | MulanPSL-2.0 | mulan permissive software license
nasa | NASA-1.3 | nasa open source agreement
naumen | Naumen | naumen public license
ncsa | NCSA | (?:university of illinois )?ncsa open source license
netcdf | NetCDF | netcdf license
ngpl | NGPL | nethack general public license
nokia | Nokia | nokia open source license
nposl | NPOSL-3.0 | non profit open software license
ntp | NTP | ntp license
oclc | OCLC-2.0 | oclc research public license
odbl | ODbL-1.0 | open (?:data commons open )?database license
odc-by | ODC-By-1.0 | open data commons attribution license
ofl | OFL-1.1 | (?:sil )?open font license
ogl | OGL-UK-3.0 | open government licen[cs]e
ogtsl | OGTSL | open group test suite license
oldap | OLDAP-2.8 | openldap public license
openssl | OpenSSL | openssl license
osl | OSL-3.0 | open software license
pddl | PDDL-1.0 | public domain dedication and license
php | PHP-3.01 | php license
postgresql | PostgreSQL | postgresql license
psf | PSF-2.0 | python software foundation license
python | Python-2.0 | python license
qpl | QPL-1.0 | q public license
rpl | RPL-1.5 | reciprocal public license
rpsl | RPSL-1.0 | realnetworks public source license
ruby | Ruby | ruby license
rscpl | RSCPL | ricoh source code public license
sgi-b | SGI-B-2.0 | sgi free software license b
simpl | SimPL-2.0 | simple public license
sissl | SISSL | sun industry standards source license
sleepycat | Sleepycat | sleepycat license
spl | SPL-1.0 | sun public license
sspl | SSPL-1.0 | server side public license
tcl | TCL | tcl tk license
ucl | UCL-1.0 | upstream compatibility license
unlicense | Unlicense | the unlicense|unlicensed free software
upl | UPL-1.0 | universal permissive license
vim | Vim | vim license
vsl | VSL-1.0 | vovida software license
w3c | W3C | w3c software (?:notice and )?license
watcom | Watcom-1.0 | sybase open watcom public license
wtfpl | WTFPL | do what the f\\w+ you want to public license|wtfpl
x-net | Xnet | x net license
xfree86 | XFree86-1.1 | xfree86 license
zlib | Zlib | zlib(?: libpng)? license
zpl | ZPL-2.1 | zope public license
"""

# Sentences that stand in the licence texts and notices: label | signature.
SENTENCES = """
mit | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | the above copyright notice and this permission notice shall be included in all copies or substantial portions
isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd | redistributions in binary form must reproduce the above copyright notice
bsd-3-clause | neither the names? of .{1,80} nor the names of its contributors may be used to endorse or promote
bsd | all advertising materials mentioning features or use of this software must display
apache | you may not use this file except in compliance with the license
apache | http www apache org licenses license 2 0
gpl | you can redistribute it and or modify it under the terms of the gnu general public license
gpl | http www gnu org licenses(?: gpl.{0,9})?
lgpl | you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl | you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl | this source code form is subject to the terms of the mozilla public license
epl | this program and the accompanying materials are made available under the terms of the eclipse public license
bsl | distributed under the boost software license version 1 0
unlicense | this is free and unencumbered software released into the public domain
cc0 | to the extent possible under law .{1,80} has waived all copyright
public-domain | (?:is|are|placed|released|dedicated) (?:in|into|to) the public domain
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable
wtfpl | you just do what the f\\w+ you want to
ofl | this font software is licensed under the sil open font license
cc-by | this work is licensed under a creative commons attribution [1-4] [05]
cc-by-sa | this work is licensed under a creative commons attribution share ?alike
cc-by-nc | this work is licensed under a creative commons attribution non ?commercial
cc-by | https? creativecommons org licenses by [1-4] [05]
cc-by-sa | https? creativecommons org licenses by sa [1-4] [05]
cc-by-nc | https? creativecommons org licenses by nc [1-4] [05]
cc-by-nd | https? creativecommons org licenses by nd [1-4] [05]
cc0 | https? creativecommons org publicdomain zero
proprietary | (?:proprietary and confidential|confidential and proprietary)(?: license)?
proprietary | unauthorized (?:copying|use|reproduction|distribution) (?:of this (?:file|software) )?.{0,60}strictly prohibited
proprietary | end user license agreement
json | the software shall be used for good not evil license
"""

# How a licence is granted, in front of its title: such a detection is surest.
# Names that ordinary sentences hold too; they count only where something is licensed under them.
SHORT_NAMES = {"cc-by": "cc by"}
GRANT = "(?:(?:dual )?licensed|released|distributed|available|published|provided|covered|governed)(?: \\w+)? (?:under|by)(?: the)?(?: terms of)?(?: the| an?)? "

# Phrases that are always reported, whatever suppresses them: label | phrase.
PINNED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isdigit() and c < 128 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "detections array<struct<label:string,first_word:long,n_words:long,weight:double>>"
)


class Rule(NamedTuple):
    label: str
    keywords: tuple[tuple[bytes, ...], ...]
    pattern: re.Pattern
    priority: int
    weight: float


def _keywords(signature: str) -> tuple[tuple[bytes, ...], ...]:
    """For each alternative of the signature, the phrases that every match of it holds, with the spaces around it."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", signature)
    if group:
        inner = ["~"] if group[2] else group[1].split("|")
        return tuple(dict.fromkeys(side for part in inner for side in _keywords(signature[: group.start()] + part + signature[group.end() :])))
    varying = r"~|(?:\[[^]]*\]|\\w\+|\.\{[0-9,]+\}|.(?=\?))\??"
    return tuple(tuple(run.encode() for run in re.split(varying, f" {side} ") if run.strip()) for side in signature.split("|"))


@cache
def rules() -> tuple[Rule, ...]:
    """All signature rules, surest first: identifiers, sentences, grants, then titles."""
    out = []

    def add(label: str, signature: str, priority: int, weight: float, grant: str = "") -> None:
        keywords, signature = _keywords(signature), f"{grant}(?:{signature})"
        out.append(Rule(label, keywords, re.compile(f"(?<= ){signature}(?= )".encode()), priority, weight))

    for line in TITLES.strip().splitlines():
        label, spdx, title = (x.strip() for x in line.split(" | "))
        add(label, "spdx license identifier " + " ".join(re.findall("[a-z0-9]+", spdx.lower())), 4, 1.0)
        add(label, title, 2, 0.95, GRANT)
        add(label, title, 1, 0.7)
    for label, name in SHORT_NAMES.items():
        add(label, name, 2, 0.95, GRANT)
    for line in SENTENCES.strip().splitlines():
        label, sentence = (x.strip() for x in line.split(" | "))
        add(label, sentence, 3, 0.9)
    # Long words of many rules are looked up first, as one missing word rules out many; then the phrases.
    uses = Counter(word for rule in out for side in rule.keywords for word in set(b" ".join(side).split()) if len(word) > 4)
    first = lambda side: (*sorted(uses.keys() & set(b" ".join(side).split()), key=lambda word: (-uses[word], word))[:2], *side)
    return tuple(sorted((r._replace(keywords=tuple(map(first, r.keywords))) for r in out), key=lambda r: -r.priority))


def detect(text: bytes) -> list[tuple[str, int, int, float]]:
    """(label, start, end, weight) of the surviving detections in a text of spaced normal words."""
    found, present = [], {}

    def holds(keyword: bytes) -> bool:
        if keyword not in present:
            present[keyword] = keyword in text
        return present[keyword]

    for rule in rules():
        if any(all(map(holds, side)) for side in rule.keywords):
            found += [(-rule.priority, m.start() - m.end(), m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    # What lies inside a detection that is as sure, or surer, is suppressed.  From left to right and longest
    # first, that shows in how far the detections of each priority reach so far.
    kept, reach = [], [0] * (1 + max(rule.priority for rule in rules()))
    for priority, _, start, end, rule in sorted(found, key=lambda x: (x[2], -x[3], x[0])):
        if max(reach[-priority:]) < end:
            reach[-priority] = end
            kept.append((rule.label, start, end, rule.weight))
    return kept


def scan_text(text: bytes) -> tuple:
    """One text's row, in the order of the schema after ``doc_id``."""
    words = text.translate(WORDS_ONLY).split()
    line = b" " + b" ".join(words) + b" "
    places = sorted((m.start(), label) for phrase, label in PINNED.items() for m in re.finditer(f"(?<= ){phrase}(?= )".encode(), line))
    found = detect(line)
    starts, at, index = {}, 0, 0
    for start in sorted({p for p, _ in places} | {f[1] for f in found}):
        index += line.count(b" ", at, start)
        starts[start], at = index - 1, start
    base = {label for _, label in places}
    miss = 1.0
    for *_, weight in found:
        miss *= 1 - weight
    return (
        len(words), len(places), starts[places[0][0]] if places else None, starts[places[-1][0]] if places else None,
        ",".join(sorted(base)), ",".join(sorted(base | {f[0] for f in found})), 1 - miss if found else 0.5 * bool(base),
        [{"label": a, "first_word": starts[s], "n_words": line.count(b" ", s, e) + 1, "weight": w} for a, s, e, w in found],
    )


def scan(docs: DataFrame) -> DataFrame:
    """Licence labels and detections of every document, one row per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty: no words, no labels, score 0.  Words are counted from 0.
    No shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("weight", pa.float64())])
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(detection)]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
        for piece in pieces(batches):
            columns = zip(*(scan_text(t) for t in utf8(piece.column("text"))))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
