"""Signature rules for licences, most specific first.

Patterns see the lower-case words of a text joined by single spaces, so
"CC-BY 4.0" reads "cc by 4 0". ``keyword`` must occur before a rule is tried.
``certainty`` says how surely a match names the licence of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

PLAIN_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: str
    keyword: str
    certainty: float


def _version(version: str) -> str:
    """The words of a version; a closing zero may be left out."""
    return f"{version[:-2]}(?: 0)?" if version.endswith(".0") else version.replace(".", " ")


#: Names, short names and versions of the GNU licences.
GNU = (
    ("gpl", "general public", "gpl", ("1.0", "2.0", "3.0")),
    ("lgpl", "(?:lesser|library) general public", "lgpl", ("2.0", "2.1", "3.0")),
    ("agpl", "affero general public", "agpl", ("1.0", "3.0")),
    ("gfdl", "free documentation", "gfdl", ("1.1", "1.2", "1.3")),
)

#: Short and long names of the Creative Commons conditions.
CREATIVE_COMMONS = (
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:s|atives|ative works)"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nd", "by nd", "attribution no ?deriv(?:s|atives|ative works)"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by", "by", "attribution"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Other licences: label, pattern of the name, keyword, versions.
NAMED = (
    ("apache", "apache(?: software)?", "apache", ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla public", "mozilla", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public", "eclipse", ("1.0", "2.0")),
    ("cpl", "common public", "common public", ("1.0",)),
    ("cddl", "common development and distribution", "common development", ("1.0", "1.1")),
    ("eupl", "european union public", "european union", ("1.0", "1.1", "1.2")),
    ("osl", "open software", "open software", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic free", "academic free", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic", "artistic", ("1.0", "2.0")),
    ("bsl", "boost software", "boost", ("1.0",)),
    ("busl", "business source", "business source", ("1.1",)),
    ("lppl", "latex project public", "latex project", ("1.0", "1.2", "1.3")),
    ("odbl", "open database", "open database", ("1.0",)),
    ("odc-by", "open data commons attribution", "open data commons", ("1.0",)),
    ("ofl", "(?:sil )?open font", "open font", ("1.0", "1.1")),
    ("cecill", "cecill", "cecill", ("1.0", "2.0", "2.1")),
    ("php", "php", "php", ("3.0", "3.01")),
    ("python", "python software foundation", "python", ("2.0",)),
    ("zpl", "zope public", "zope", ("1.1", "2.0", "2.1")),
    ("sspl", "server side public", "server side", ("1.0",)),
    ("rpl", "reciprocal public", "reciprocal", ("1.1", "1.5")),
    ("ms-pl", "microsoft public", "microsoft", ()),
    ("ms-rl", "microsoft reciprocal", "microsoft", ()),
    ("isc", "isc", "isc ", ()),
    ("zlib", "(?:zlib|zlib libpng)", "zlib", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "do what the fuck you want to public", "do what the", ()),
    ("ncsa", "university of illinois ncsa(?: open source)?", "ncsa", ()),
    ("postgresql", "postgresql", "postgresql", ()),
    ("ruby", "ruby", "ruby", ()),
    ("vim", "vim", "vim ", ()),
    ("openssl", "openssl", "openssl", ()),
    ("json", "json", "json", ()),
    ("beerware", "beer ?ware", "beer", ()),
    ("mulan", "mulan (?:permissive software|psl)", "mulan", ("1.0", "2.0")),
    ("bsd-2-clause", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)", "bsd", ()),
    ("bsd-3-clause", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)", "bsd", ()),
    ("bsd-4-clause", "(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)", "bsd", ()),
    ("0bsd", "(?:zero clause bsd|bsd zero clause|0bsd)", "bsd", ()),
    ("bsd", "bsd", "bsd", ()),
    ("mit-0", "mit (?:0|no attribution)", "mit ", ()),
    ("mit", "(?:mit|expat)", "license", ()),
)

#: Sentences of licence texts that do not name the licence.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted", 0.9),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use", 0.8),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution", 0.8),
    ("bsd-3-clause", "neither the name of .{1,80}? nor the names of its contributors", "nor the names", 0.9),
    ("gpl", "this program is free software you can redistribute it and or modify it", "free software", 0.8),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors", "provided as is", 0.7),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", 0.95),
    ("public-domain", "(?:dedicated to|released into|placed in|in) the public domain", "public domain", 0.6),
    ("cc0-1.0", "(?:cc0|creative commons zero)(?: 1 0| universal)*", "cc0", 0.9),
    ("cc0-1.0", "creative commons zero(?: 1 0| universal)*", "commons zero", 0.9),
    ("proprietary", "(?:confidential and proprietary|proprietary and confidential)", "proprietary", 0.7),
    ("all-rights-reserved", "(?:all rights reserved|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)", "r", 0.5),
)


def signature_rules() -> list[Rule]:
    """All rules; where two match the same words, the earlier one counts."""
    rules = []
    for label, name, short, versions in GNU:
        for version in versions:
            spelled = f"(?:gnu )?{name} license(?: as published by the free software foundation)?(?: either)?(?: version| v)?"
            for suffix, words in (("-or-later", " (?:or (?:any |at your option any )?later(?: version)?|or newer|plus)"), ("-only", " only"), ("", "")):
                rules.append(Rule(f"{label}-{version}{suffix}", f"{spelled} ?{_version(version)}{words}", name.rpartition(" ")[2] if ")" in name else name, 0.95))
                rules.append(Rule(f"{label}-{version}{suffix}", f"(?:gnu )?{short}(?: version| v|v)? ?{_version(version)}{words}", short, 0.9))
        rules.append(Rule(label, f"(?:gnu )?{name} license", name.rpartition(" ")[2] if ")" in name else name, 0.7))
        rules.append(Rule(label, f"gnu {short}", short, 0.7))
    for label, short, name in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            rules.append(Rule(f"cc-{label}-{version}", f"cc {short}(?: v)? {version.replace('.', ' ')}", "cc by", 0.95))
            rules.append(Rule(f"cc-{label}-{version}", f"creative commons {name}(?: license)?(?: version)? {version.replace('.', ' ')}", "creative commons", 0.95))
        rules.append(Rule(f"cc-{label}", f"cc {short}", "cc by", 0.8))
        rules.append(Rule(f"cc-{label}", f"creative commons {name}", "creative commons", 0.8))
    for label, name, keyword, versions in NAMED:
        for version in versions:
            rules.append(Rule(f"{label}-{version}", f"{name} licen[cs]e(?: version| v)? ?{_version(version)}", keyword, 0.95))
            rules.append(Rule(f"{label}-{version}", f"spdx license identifier {label.replace('-', ' ')} {_version(version)}", "spdx", 1.0))
        rules.append(Rule(label, f"{name} licen[cs]e", keyword, 0.75))
        rules.append(Rule(label, f"spdx license identifier {label.replace('-', ' ')}", "spdx", 1.0))
    return rules + [Rule(*sentence) for sentence in SENTENCES]
