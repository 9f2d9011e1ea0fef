"""Find license statements in texts with ordered signature rules.

Rules are regular expressions over normalised text: lower-case words joined by single spaces, so
line breaks, comment marks and punctuation don't matter. A rule is tried only on texts that hold
its keyword. Where detections overlap, one that lies within a detection of an earlier or
equal rank is suppressed, so "GNU General Public License, version 3" is not also a bare mention.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.textbytes import plain_words, raw_texts


@dataclass(frozen=True)
class Rule:
    """``rank`` orders rules (0 first); ``always`` keeps a detection whatever it lies within."""

    name: str
    label: str
    rank: int
    confidence: float
    keyword: str
    pattern: str
    always: bool = False


#: Phrases that are reported wherever their words stand one after another.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences that occur in one license's own text: label, a word that is always part of it, and the pattern.
LICENSE_TEXTS = """
mit              permission      permission is hereby granted free of charge to any person obtaining a copy of this software
mit              warranty        the software is provided as is without warranty of any kind express or implied
mit-0            permission      permission is hereby granted free of charge .{0,300} without restriction .{0,300} to permit persons to whom the software is furnished to do so the software
isc              permission      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd              redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause     endorse         neither the name of .{1,120} may be used to endorse or promote products
bsd-4-clause     advertising     all advertising materials mentioning features or use of this software must display
apache-2.0       compliance      you may not use this file except in compliance with the license
apache-2.0       reproduction    terms and conditions for use reproduction and distribution
apache-2.0       applicable      unless required by applicable law or agreed to in writing software distributed under the license
gpl              redistribute    this program is free software you can redistribute it and or modify it
gpl              verbatim        everyone is permitted to copy and distribute verbatim copies of this license document
lgpl             redistribute    this library is free software you can redistribute it and or modify it
agpl-3.0         remotely        interact with (?:it|the software) remotely through a computer network
mpl-2.0          mozilla         this source code form is subject to the terms of the mozilla public license
epl              accompanying    this program and the accompanying materials are made available under the terms of the eclipse public license
unlicense        unencumbered    this is free and unencumbered software released into the public domain
zlib             warranty        this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib             altered         altered source versions must be plainly marked as such
bsl-1.0          permission      permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
wtfpl            public          do what the (?:fuck|f\\w*) you want to public license
postgresql       permission      permission to use copy modify and distribute this software and its documentation for any purpose without fee
artistic         intent          the intent of this document is to state the conditions under which a package may be copied
ofl-1.1          bundled         the fonts including any derivative works can be bundled embedded redistributed and or sold
cc0-1.0          deed            the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0          waived          to the extent possible under law .{1,120} waived all copyright
public-domain    domain          (?:dedicated to|released into|placed in|is in) the public domain
proprietary      unauthorized    unauthorized (?:copying|use|reproduction|distribution) .{0,80}(?:prohibited|forbidden)
proprietary      unauthorised    unauthorised (?:copying|use|reproduction|distribution) .{0,80}(?:prohibited|forbidden)
proprietary      reproduced      no part of this (?:publication|work|document|book) may be reproduced
proprietary      reproduced      this (?:publication|work|document|book) may not be reproduced
proprietary      confidential    (?:proprietary and confidential|confidential and proprietary)
proprietary      written         without (?:the )?(?:prior|express) written (?:permission|consent)
afl-3.0          academic        licensed under the academic free license version 3 0
agpl-3.0         affero          under the terms of the gnu affero general public license as published by the free software foundation
agpl-3.0         cooperation          specifically designed to ensure cooperation with the community in the case of network server software
aladdin          aladdin         aladdin free public license
apache-1.1       apache          this product includes software developed by the apache software foundation
apache-2.0       contributor     licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0       apache          www apache org licenses license 2 0
apache-2.0       perpetual       each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
perl             perl            (?:redistribute it and or modify it )?under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
beerware         beer            if we meet some day and you think this stuff is worth it you can buy me a beer
bsd-2-clause     binary          redistributions in binary form must reproduce the above copyright notice
bsd-2-clause     retain          redistributions of source code must retain the above copyright notice
bsd              regents         this software is provided by the (?:regents|copyright holders) and contributors as is
bsd              governed        use of this source code is governed by a bsd style license
bsd-4-clause     california      this product includes software developed by the university of california berkeley
busl-1.1         licensor        the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
busl-1.1         change          effective on the change date .{0,200}under the terms of the change license
bzip2            bzip2           this program bzip2 the associated library libbzip2 and all documentation are copyright
bsl-1.0          boost           distributed under the boost software license version 1 0
cc-by            creativecommons creativecommons org licenses by [1-4] [05]
cc-by-sa         creativecommons creativecommons org licenses by sa [1-4] [05]
cc-by-nd         creativecommons creativecommons org licenses by nd [1-4] [05]
cc-by-nc         creativecommons creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa      creativecommons creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd      creativecommons creativecommons org licenses by nc nd [1-4] [05]
cc0-1.0          creativecommons creativecommons org publicdomain zero 1 0
cc-by            credit          you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-nc         commercial      you may not use the material for commercial purposes
cc-by-nd         remix           if you remix transform or build upon the material you may not distribute the modified material
cc-by-sa         remix           if you remix transform or build upon the material you must distribute your contributions under the same license
cddl             common          the contents of this file are subject to the terms of the common development and distribution license
cecill           cecill          this software is governed by the cecill(?: [bc])? license under french law
cpal-1.0         attribution     subject to the common public attribution license version 1 0
cpl-1.0          common          made available under the terms of the common public license v(?:ersion )?1 0
curl             curl            curl and libcurl are licensed under
elastic-2.0      managed         you may not provide the software to third parties as a hosted or managed service
epl-2.0          eclipse         made available under the terms of the eclipse public license (?:v |version )?2 0
epl-1.0          eclipse         made available under the terms of the eclipse public license (?:v |version )?1 0
eupl             eupl            licensed under the eupl(?: version)? 1 [12]
freetype         freetype        portions of this software are copyright .{0,40}the freetype project
gfdl             invariant       with no invariant sections no front cover texts and no back cover texts
gfdl             documentation   permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gpl-2.0          version         gnu general public license as published by the free software foundation (?:either )?version 2 of the license
gpl-3.0          version         gnu general public license as published by the free software foundation (?:either )?version 3 of the license
gpl              received        you should have received a copy of the gnu general public license along with this program
gpl              copyleft        the gnu general public license is a free copyleft license for software and other kinds of works
lgpl             received        you should have received a copy of the gnu (?:lesser|library) general public license along with this library
lgpl-2.1         lesser          gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3.0         lesser          gnu lesser general public license as published by the free software foundation either version 3 of the license
hpnd             hereby          permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
icu              unicode         permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ijg              jpeg            this software is based in part on the work of the independent jpeg group
ipl-1.0          ibm             subject to the terms of the ibm public license version 1 0
isc              isc             isc license copyright
json             evil            the software shall be used for good not evil
libpng           png             the png reference library is supplied as is
libtiff          tiff            permission to use copy modify distribute and sell this software and its documentation .{0,300}libtiff
lppl             latex           distributed and or modified under the conditions of the latex project public license
mit              substantial     the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit              liable          in no event shall the authors or copyright holders be liable for any claim damages or other liability
mit              found           use of this source code is governed by an mit style license that can be found
mpl-1.1          mozilla         the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0          mozilla         you can obtain one at (?:https? )?(?:www )?mozilla org mpl 2 0
ms-pl            microsoft       microsoft public license ms pl
mulan-2.0        mulan           licensed under mulan psl v2
naist            nara            nara institute of science and technology .{0,200}all rights reserved use reproduction and distribution of this software is permitted
ncsa             illinois        developed by .{0,120}university of illinois at urbana champaign
nist             standards       this software was developed (?:at|by employees of) the national institute of standards and technology
npl-1.1          netscape        the contents of this file are subject to the netscape public license
odbl-1.0         database        made available under the open database license
odbl-1.0         openstreetmap   openstreetmap contributors
odc-by-1.0       commons         made available under the open data commons attribution license
ofl-1.1          font            this font software is licensed under the sil open font license version 1 1
ogl-3.0          government      contains public sector information licensed under the open government licen[cs]e v(?:ersion )?3 0
openssl          openssl         this product includes software developed by the openssl project for use in the openssl toolkit
openssl          eric            this product includes cryptographic software written by eric young
osl-3.0          open            licensed under the open software license version 3 0
pddl-1.0         dedication      made available under the public domain dedication and license
php-3.01         php             this source file is subject to version 3 0?1 of the php license
php-3.01         php             this product includes php software freely available from
polyform         polyform        polyform (?:noncommercial|small business|shield|strict|internal use) license
python-2.0       psf             this license agreement is between the python software foundation psf and the individual or organization
qpl-1.0          trolltech       may be distributed under the terms of the q public license as defined by trolltech
ruby             ruby            you can redistribute it and or modify it under (?:the same terms as ruby|either the terms of the 2 clause bsdl)
sissl            sun             subject to the sun industry standards source license
sspl-1.0         mongodb         under the terms of the server side public license version 1 as published by mongodb
sleepycat        accompanied     redistributions in any form must be accompanied by information on how to obtain complete source code
tcl              authors         the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose
unlicense        unlicense       for more information please refer to (?:https? )?unlicense org
upl-1.0          permissive      universal permissive license v(?:ersion )?1 0
vim              vim             vim is charityware
w3c              w3c             this work is being provided by the copyright holders under the following license .{0,200}w3c
w3c              w3c             w3c software (?:notice and|and document) license
zlib             misrepresented  the origin of this software must not be misrepresented you must not claim that you wrote the original software
zpl-2.1          zope            subject to the provisions of the zope public license
us-government    government      (?:this (?:work|software) )?is a work of the (?:u s|united states) government and is not subject to copyright
public-domain    disclaims       the authors? disclaims? copyright to this source code
public-domain    known           no known copyright restrictions
non-commercial   commercial      (?:free )?for (?:personal and )?non ?commercial use only
non-commercial   academic        for academic and research (?:use|purposes) only
proprietary      permission      may not be (?:reproduced|copied|distributed|republished|transmitted) .{0,80}without (?:the )?(?:prior |express |written )+permission
proprietary      trade           contains trade secrets and proprietary information
proprietary      reverse         you may not reverse engineer decompile or disassemble
proprietary      nontransferable grants? you a limited non ?exclusive nontransferable license
proprietary      eula            end user license agreement eula
copyright        copyright       copyright (?:c )?(?:19|20)\\d\\d
copyright        copyright       (?:19|20)\\d\\d copyright
"""

#: Licenses by name: label, then a pattern of the name without the words "license" and "the".
LICENSE_NAMES = """
gpl-1.0              (?:gnu )?(?:general public license|gpl) (?:version |v )?1(?: 0)?
gpl-2.0              (?:gnu )?(?:general public license|gpl) (?:version |v )?2(?: 0)?
gpl-3.0              (?:gnu )?(?:general public license|gpl) (?:version |v )?3(?: 0)?
gpl-2.0              gplv2
gpl-3.0              gplv3
gpl                  (?:gnu )?(?:general public|gpl)
lgpl-2.1             (?:gnu )?(?:(?:lesser|library) general public license|lgpl) (?:version |v )?2(?: [01])?
lgpl-3.0             (?:gnu )?(?:lesser general public license|lgpl) (?:version |v )?3(?: 0)?
lgpl                 (?:gnu )?(?:(?:lesser|library) general public|lgpl)
agpl-3.0             (?:gnu )?(?:affero general public license|agpl) (?:version |v )?3(?: 0)?
agpl                 (?:gnu )?(?:affero general public|agpl)
gfdl                 (?:gnu )?(?:free documentation|gfdl)
apache-1.1           apache (?:software )?(?:license )?(?:version |v )?1(?: [01])?
apache-2.0           apache (?:software )?(?:license )?(?:version |v )?2(?: 0)?
apache               apache(?: software)?
mit                  (?:mit|expat|x11)
bsd-2-clause         (?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)
bsd-3-clause         (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)
bsd-4-clause         (?:original bsd|bsd 4 clause|4 clause bsd)
bsd                  bsd
isc                  isc
mpl-1.1              mozilla public license (?:version |v )?1(?: [01])?
mpl-2.0              (?:mozilla public license|mpl) (?:version |v )?2(?: 0)?
mpl                  (?:mozilla public|mpl)
epl-1.0              (?:eclipse public license|epl) (?:version |v )?1(?: 0)?
epl-2.0              (?:eclipse public license|epl) (?:version |v )?2(?: 0)?
epl                  (?:eclipse public|epl)
cddl                 (?:common development and distribution|cddl)(?: 1 [01])?
cpl-1.0              common public(?: license version 1 0)?
eupl                 (?:european union public|eupl)(?: 1 [12])?
osl-3.0              open software(?: 3 0)?
afl-3.0              academic free(?: 3 0)?
artistic-2.0         artistic (?:license )?2(?: 0)?
artistic             artistic
bsl-1.0              boost software(?: license)?(?: version)?(?: 1 0)?
busl-1.1             business source(?: license)?(?: 1 1)?
sspl-1.0             server side public
elastic-2.0          elastic (?:license )?2(?: 0)?
ms-pl                microsoft public
ms-rl                microsoft reciprocal
ncsa                 (?:university of illinois )?ncsa(?: open source)?
python-2.0           (?:python software foundation|psf)
php-3.01             php
ruby                 ruby
perl                 perl
postgresql           postgresql
openssl              openssl
zlib                 (?:zlib|zlib libpng)
unlicense            unlicense
wtfpl                wtfpl
vim                  vim
ofl-1.1              (?:sil )?open font(?: license)?(?: 1 1)?
odbl-1.0             (?:open database|odbl)
odc-by-1.0           open data commons attribution
pddl-1.0             public domain dedication and
cc0-1.0              (?:cc0|cc zero|creative commons zero)(?: 1 0)?
cc-by-nc-nd          (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\\w*)(?: [1-4] [05])?(?: (?:international|unported|generic))?
cc-by-nc-sa          (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?(?: (?:international|unported|generic))?
cc-by-nc             (?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?(?: (?:international|unported|generic))?
cc-by-nd             (?:cc by nd|creative commons attribution no ?deriv\\w*)(?: [1-4] [05])?(?: (?:international|unported|generic))?
cc-by-sa             (?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?(?: (?:international|unported|generic))?
cc-by                (?:cc by|creative commons attribution)(?: [1-4] [05])?(?: (?:international|unported|generic))?
creative-commons     creative commons
"""

#: Labels whose names are everyday words or names of other things. Only a tag, or "under the ... license", tells them.
EVERYDAY_NAMES = {"artistic", "elastic-2.0", "isc", "openssl", "osl-3.0", "perl", "php-3.01", "postgresql", "python-2.0", "ruby", "vim"}

#: The ways in which a license's name is used: form, rank, confidence, a keyword and the pattern around the name.
#: Of matches with equal rank and length the first form counts, so a name with its version comes before the plain name.
NAME_FORMS = """
tag        1  1.0   spdx       spdx licen[sc]e identifier {name}(?: only| or later)?
grant      2  0.95  under      (?:licen[sc]ed|released|distributed|available|provided|published|redistributed|shared|covered) under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: licen[sc]e)?(?: (?:version |v )?\\d(?: \\d)?)?
version    3  0.9   license    (?=(?:[a-z]+ ){1,4}license (?:version |v )?\\d){name}(?<=\\d)
text       3  0.9   license    {name}(?: public)? license(?: (?:version |v )?\\d(?: \\d)?)?
text       3  0.9   licence    {name}(?: public)? licence(?: (?:version |v )?\\d(?: \\d)?)?
field      3  0.85  license    license (?:is )?{name}
"""

#: The forms for ``EVERYDAY_NAMES``.
EVERYDAY_FORMS = """
tag        1  1.0   spdx       spdx licen[sc]e identifier {name}
grant      2  0.95  under      under (?:the )?(?:terms of )?(?:the |an? )?{name} licen[sc]e
"""


def _table(text: str, parts: int) -> list[list[str]]:
    return [line.split(None, parts - 1) for line in text.strip().splitlines()]


def license_rules() -> list[Rule]:
    """Every rule, in rank order: base phrases, texts of licenses, then each name in each form."""
    rules = [Rule(f"phrase {p}", label, 0, 0.6, max(p.split(), key=len), p, always=True) for p, label in BASE_PHRASES.items()]
    for label, keyword, pattern in _table(LICENSE_TEXTS, 3):
        rules.append(Rule(f"text {label}", label, 1, 0.5 if label in ("copyright", "public-domain") else 0.95, keyword, pattern))
    names = _table(LICENSE_NAMES, 2)
    forms = [(form, False) for form in _table(NAME_FORMS, 5)] + [(form, True) for form in _table(EVERYDAY_FORMS, 5)]
    for (form, rank, confidence, keyword, around), everyday in forms:
        for label, name in names:
            if (label in EVERYDAY_NAMES) == everyday:
                rules.append(Rule(f"{form} {label}", label, int(rank), float(confidence), keyword, around.replace("{name}", f"(?:{name})")))
    return sorted(rules, key=lambda r: r.rank)


def detect(words: list[bytes], rules: list[tuple[int, Rule, re.Pattern]]) -> list[tuple[int, int, Rule]]:
    """Detections in a text as (first word, number of words, rule), those within better ones left out."""
    text = " " + b" ".join(words).decode("utf-8", "replace") + " "
    found = []
    for order, rule, pattern in rules:
        first = done = 0
        at = pattern.search(text)
        while at:
            first += text.count(" ", done, at.start())
            done = at.start()
            found.append((rule.rank, -(at.end() - at.start()), order, first, at.group().count(" ") - 1, rule))
            at = pattern.search(text, at.end() - 1)
    kept: list[tuple[int, int, Rule]] = []
    for _, _, _, first, many, rule in sorted(found, key=lambda f: f[:5]):
        if rule.always or not any(a <= first and first + many <= a + n for a, n, r in kept if not r.always):
            kept.append((first, many, rule))
    return sorted(kept, key=lambda k: (k[0], k[1], k[2].name))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """License statements of each row of ``docs`` (``item``, ``text``).

    Returns ``item``, ``words`` (the text's word count), ``score`` (the probability that at least
    one detection is right, 0 without any) and ``found``, an array of (``label``, ``rule``,
    ``base``, ``first_word`` from 0, ``words``) in text order. Null and empty texts have no words
    and no detections. Repeated rows give repeated results, and other columns are ignored.
    """
    rules = license_rules() if rules is None else rules
    by_keyword: dict[str, list] = {}
    for order, rule in enumerate(rules):
        by_keyword.setdefault(rule.keyword, []).append((order, rule))
    letters = bytes(c or 0x20 for c in plain_words().tolist())
    kind = pa.list_(pa.struct([("label", pa.string()), ("rule", pa.string()), ("base", pa.bool_()), ("first_word", pa.int64()), ("words", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {k.encode(): [(o, r, re.compile(f" {r.pattern} ")) for o, r in own] for k, own in by_keyword.items()}
        for batch in batches:
            counts, scores, found = [], [], []
            for text in raw_texts(batch.column("text")):
                text = text.as_py().translate(letters)
                words = text.split()
                counts.append(len(words))
                tried = [rule for keyword, own in ready.items() if keyword in text for rule in own]
                mine = detect(words, tried) if tried else []
                doubt = 1.0
                for _, _, rule in mine:
                    doubt *= 1 - rule.confidence
                scores.append(1 - doubt)
                found.append([{"label": r.label, "rule": r.name, "base": r.always, "first_word": a, "words": n} for a, n, r in mine])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array(counts, pa.int64()), pa.array(scores, pa.float64()), pa.array(found, kind)],
                names=["item", "words", "score", "found"],
            )

    shape = "item bigint, words bigint, score double, found array<struct<label string, rule string, base boolean, first_word bigint, words bigint>>"
    return docs.select("item", "text").mapInArrow(scan, shape)
