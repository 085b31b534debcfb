"""Licence scans: sentences are recognised one by one, then their order is matched against licence rules."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences in normalised form, by identifier.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-the": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
                 " documentation files the software to deal in the software without restriction including without"
                 " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the"
                 " software and to permit persons to whom the software is furnished to do so subject to the following"
                 " conditions",
    "mit-include": "the above copyright notice and this permission notice shall be included in all copies or substantial"
                   " portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
                 " hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-notice-short": "licensed under the gnu general public license version 3",
    "gpl2-notice": "licensed under the gnu general public license version 2",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
                " public license as published by the free software foundation either version 3 of the license or at your"
                " option any later version",
    "gpl-receive": "you should have received a copy of the gnu general public license along with this program",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided"
                 " that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the"
                  " following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and"
                  " the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                " promote products derived from this software without specific prior written permission",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc0-notice": "licensed under cc0 1 0",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "reserved": "all rights reserved",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to"
                  " alter it and redistribute it freely",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
                   " accompanying documentation covered by this license",
}
_GNU_TEXT = ("under the terms of the gnu {} as published by the free software foundation either version {} of the license or at your"
             " option any later version")
SENTENCES |= {f"{name}-or-later-text": _GNU_TEXT.format(words, version) for name, words, version in [
    ("GPL-2.0", "general public license", "2"), ("GPL-3.0", "general public license", "3"),
    ("LGPL-2.1", "lesser general public license", "2 1"), ("LGPL-3.0", "lesser general public license", "3"),
    ("AGPL-3.0", "affero general public license", "3")]}

_VERSION = r"(?: license)?(?: version)? ?v? ?"
_LATER = r"(?: of the license)?(?: or| and)(?: at your option)?(?: any)? (?:later|newer)"
_GNU = {"GPL": r"(?:general public license(?: gpl)?|gpl)", "LGPL": r"(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
        "AGPL": r"(?:affero general public license(?: agpl)?|agpl)"}
_CC = r"(?:cc|creative commons) (?:by|attribution)"
_NC, _SA, _ND = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s)"

# Names by which notices call a licence, in normalised form.  A name stands before those that it begins with.
NAMES = {
    **{f"{kind}-{version}-{which}": rf"(?:gnu )?{words}{_VERSION}{number}{later}"
       for kind, words in _GNU.items()
       for version, number in (("2.1", "2 1"), ("2.0", "2(?! 1)(?: 0)?"), ("3.0", "3(?: 0)?")) if (kind, version) not in (("GPL", "2.1"), ("AGPL", "2.1"), ("AGPL", "2.0"))
       for which, later in (("or-later", _LATER), ("only", ""))},
    "MIT": "(?:mit|expat)(?: license)?",
    "ISC": "isc(?: license)?",
    "Apache-2.0": rf"(?:apache(?: software)?|asl){_VERSION}2(?: 0)?",
    "BSD-3-Clause": r"(?:(?:new|modified|revised) bsd|bsd(?: license)? 3(?: clause)?|(?:3|three) clause bsd)",
    "BSD-2-Clause": r"(?:(?:simplified|freebsd) bsd|bsd(?: license)? 2(?: clause)?|(?:2|two) clause bsd)",
    "MPL-2.0": rf"(?:mozilla public license(?: mpl)?|mpl){_VERSION}2(?: 0)?",
    "EPL-2.0": rf"(?:eclipse public license(?: epl)?|epl){_VERSION}2(?: 0)?",
    "EPL-1.0": rf"(?:eclipse public license(?: epl)?|epl){_VERSION}1(?: 0)?",
    "Unlicense": "unlicense",
    "Zlib": "zlib(?: libpng)?(?: license)?",
    "BSL-1.0": rf"(?:boost software license|bsl){_VERSION}1(?: 0)?",
    **{f"CC-BY{short}-4.0": rf"(?:a )?{_CC}{words}(?: license)? 4 0" for short, words in (
        ("-NC-SA", _NC + _SA), ("-NC-ND", _NC + _ND), ("-NC", _NC), ("-SA", _SA), ("-ND", _ND), ("", ""))},
    "CC0-1.0": "(?:cc0|creative commons zero)(?: 1 0)?",
    "BSD": "bsd(?: style)?(?: license)?",  # which of them is not said
}
_NAME = "(?:" + "|".join(NAMES.values()) + r")\b"
# A notice, whatever it is about, and further licences that it names.
NOTICE = (r"(?:(?:licensed|released|distributed|published|available|provided|covered) (?:under|by)(?: (?:either|both))?(?: the)?"
          rf"(?: terms(?: and conditions)? of)?(?: the)?|spdx license identifier) {_NAME}|(?<=.)\G(?: license)? (?:and|or)(?: the)? {_NAME}")

# A line that is nothing but a licence's name, as above its text, or a field that holds the name.
TITLE = r"(?im)^[^\p{L}\p{N}\n]*(?:licen[sc]e *[:=] *([^\n]{2,80})|((?:the )?(?:gnu|mit|expat|isc|apache|bsd|new bsd|simplified bsd|mozilla|eclipse|zlib|boost)\b[^\n]{0,80}))$"
# What may follow the name in a title: the date of the licence, on its own line in some.
_TITLE_NAME = r"^(?:the )?%s(?: license)?(?: (?:[0-9]+(?:th)? )?(?:january|february|june|august|november) (?:[0-9]+(?:th)? )?[0-9]{4})?$"
_DATED = r"(?i)(licen[sc]e)[ \t]*\n[ \t]*(version [0-9.]+)"

# Licences by the sentences that state them, in order; other text may stand between.  A longer rule
# stands before the shorter ones that it contains.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-include"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-the"]),
    ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-only", ["gpl3-notice-short"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Proprietary", ["reserved"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-free"]),
    ("BSL-1.0", ["boost-grant"]),
    *((name.removesuffix("-text"), [name]) for name in SENTENCES if name.endswith("-or-later-text")),
    *((name, [f"named-{name}"]) for name in NAMES),
]

# A longer rule's match rules out these.
CONTAINED = {"BSD-3-Clause": "BSD-2-Clause"}

# Every known sentence and notice holds one of these, so a text without them has no licence sentence.
ANCHORS = r"(?i)licen[sc]e|permission|redistribut|reserved|copyright|released|distributed|published|available|provided|covered|unencumbered"


def _normalise(sentence: Column) -> Column:
    """Lower case, punctuation to spaces, British to American spelling, and ``3+`` as ``3 or later``."""
    words = F.btrim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(pl[ v-]*[0-9.]+)\+", "$1 or later"), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, r"\blicence", "license")


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of ``text``, in order.

    Each paragraph is searched as one run of words: licences are often wrapped,
    and notices often end without a full stop.  A notice that is no known
    sentence gives ``named-`` and the licence that it names.
    """
    known = F.create_map(*[F.lit(x) for x in chain(*((s, name) for name, s in SENTENCES.items()))])
    # The longest first, as some begin like others.
    sentences = "|".join(sorted(SENTENCES.values(), key=len, reverse=True))
    pattern = rf"\b(?<!\bnot )(?:{sentences})\b(?!{_LATER})|\b(?<!\bnot )(?:{NOTICE})"

    def named(notice: Column) -> Column:
        return F.coalesce(*[F.when(notice.rlike(rf" {words}$"), F.lit(f"named-{name}")) for name, words in NAMES.items()])

    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: p.rlike(ANCHORS))
    found = F.flatten(F.transform(paragraphs, lambda p: F.regexp_extract_all(_normalise(p), F.lit(pattern), F.lit(0))))
    return F.when(text.rlike(ANCHORS), F.transform(found, lambda s: F.coalesce(F.try_element_at(known, s), named(s)))).otherwise(F.array().cast("array<string>"))


def licence_titles(text: Column) -> Column:
    """``named-`` identifiers of the licences that titles and fields of ``text`` name.  A title's version may stand on a line of its own."""
    lines = F.regexp_extract_all(F.regexp_replace(text, _DATED, "$1 $2"), F.lit(TITLE), F.lit(0))

    def named(line: Column) -> Column:
        title = F.regexp_replace(_normalise(line), "^license (?=.)", "")
        return F.coalesce(*[F.when(title.rlike(_TITLE_NAME % f"(?:{words})"), F.lit(f"named-{name}")) for name, words in NAMES.items()])

    return F.when(text.rlike(r"(?i)licen[sc]e"), F.array_compact(F.transform(lines, named))).otherwise(F.array().cast("array<string>"))


def licences_of(sentences: Column) -> Column:
    """Sorted names of the licences whose rules the identifier sequence fulfils."""
    line = F.concat(F.lit(" "), F.array_join(sentences, " "), F.lit(" "))
    names = [F.when(line.rlike(" " + " (.* )?".join(ids) + " "), F.lit(name)) for name, ids in RULES]
    matched = F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
    for longer, shorter in CONTAINED.items():
        matched = F.when(F.array_contains(matched, longer), F.array_remove(matched, shorter)).otherwise(matched)
    return F.when(F.size(sentences) > 0, matched).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its licence sentences in order and then its titles, the licences they state, and how many.

    A NULL or empty text has none.  Repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.concat(licence_sentences(text), licence_titles(text)).alias("sentences"))
            .withColumn("licences", licences_of(F.col("sentences")))
            .withColumn("n_licences", F.size("licences").cast("long")))
