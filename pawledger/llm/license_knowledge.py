"""Patterns for the license scanner: common license names and sentences, and rules that map their sequences to licenses.

Patterns apply to normalized sentences: lowercase words and version numbers separated by single spaces. Text matched
by an earlier pattern has already been replaced with a ``<NAME:version>`` or ``[SENTENCE]`` marker.
"""

# Case-insensitive prefilter: only sentences containing one of these stems are scanned. Every known sentence has one.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "redistribut",
    "permission",
    "warrant",
    "liable",
    "advertising materials",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# An unrecognized sentence is flagged for review if it matches this pattern.
LEGAL_TERM_PATTERN = (
    r"\b(?:(?:sub|re)?licens|copyright|rights reserved|redistribut\w* (?:and|of|in|is|it)\b|warrant(?:y|ies)\b"
    r"|permission (?:is|notice)\b|written permission|be (?:held )?liable\b|public domain|creative commons|cc by\b)"
)

_ARTICLE = (
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)?"
)
_WORD = r" [^ <\[]++"
_NAME_MARKER = r"<[^>]++>"
_GRANT = (
    r"(?<!not )(?<!not be )(?<!not been )(?<!never )(?<!nor )(?<!neither )(?<!no longer )"
    r"\b(?:(?:licensed|released|distributed|published|available|provided|modify (?:it|this \w+)|file to you) under"
    r"|governed by|covered by|subject to|^license)"
)
_ADDITIONAL_LICENSE = rf"(?:(?:{_WORD}){{0,12}}? (?:or|and)(?: at your option| alternatively)?(?: under)?)?{_ARTICLE} {_NAME_MARKER}"
_TITLE = rf"^(?:the )?{_NAME_MARKER}(?:(?: \d\d?)? [a-z]+ \d{{4}}| international| universal)?(?: http.*)?$"

# A license name matches only in a grant, in a list continuing a grant, or as a title. Known sentences match anywhere.
STATEMENT_PATTERN = rf"{_GRANT}{_ARTICLE} {_NAME_MARKER}(?:{_ADDITIONAL_LICENSE})*+|{_TITLE}|\[[^\]]++\]"

_VERSION = r"(?:(?:(?! or | and | under )[^<\[]){0,80}? version | ?v ?| )(\d(?:\.\d)?)(?: license)?"
_LATER = (
    r"(?: of the license)?(?: as published by the free software foundation)?"
    r" or(?: at your option)?(?: any)? (?:later|newer|higher)(?: version)?"
)
_CC = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv[a-z]*)"
_SA = r"(?:sa|share ?alike)"
_CC_VERSION = r"(?: license)?(?:(?: version)? (\d\.\d))?"
_NAME_SUFFIX = r"(?: style)?(?: licenses?|$|(?= or | and | <))"

# Name pattern and earliest version of each GNU license. A grant without a version allows any version.
_GNU_LICENSES = {
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)", "3.0"),
    "LGPL": (r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "2.0"),
    "GPL": (r"(?:gnu )?(?:general public license|gpl)", "1.0"),
    "GFDL": (r"(?:gnu )?(?:free documentation license|gfdl)", "1.1"),
}

# License name patterns by identifier, applied in order. A pattern's capture group is the version.
NAME_PATTERNS = {
    **{
        f"{name}_LATER": rf"{pattern}{_VERSION}{_LATER}"
        for name, (pattern, _) in _GNU_LICENSES.items()
    },
    **{name: rf"{pattern}{_VERSION}" for name, (pattern, _) in _GNU_LICENSES.items()},
    **{f"{name}_ANY": pattern for name, (pattern, _) in _GNU_LICENSES.items()},
    "APACHE": rf"apache(?:(?: software)? license|(?= v? ?\d))(?:{_VERSION})?",
    "MPL": rf"(?:mozilla public license|mpl)(?:{_VERSION})?",
    "EPL": rf"(?:eclipse public license|epl)(?:{_VERSION})?",
    "ARTISTIC": rf"artistic license(?:{_VERSION})?",
    "CC_BY_NC_ND": rf"{_CC} {_NC} {_ND}{_CC_VERSION}",
    "CC_BY_NC_SA": rf"{_CC} {_NC} {_SA}{_CC_VERSION}",
    "CC_BY_NC": rf"{_CC} {_NC}{_CC_VERSION}",
    "CC_BY_ND": rf"{_CC} {_ND}{_CC_VERSION}",
    "CC_BY_SA": rf"{_CC} {_SA}{_CC_VERSION}",
    "CC_BY": rf"{_CC}{_CC_VERSION}",
    "CC_ZERO": r"(?:creative commons (?:cc0|zero)|cc0)(?: 1\.0)?",
    **{
        f"BSD_{n}": rf"(?:bsd {n} clause|{n} clause bsd)(?: license)?"
        for n in (2, 3, 4)
    },
    "BSD": rf"(?:new |modified |revised |simplified )?bsd{_NAME_SUFFIX}",
    "MIT": rf"mit{_NAME_SUFFIX}",
    "ISC": rf"isc{_NAME_SUFFIX}",
    "OTHER": r"(?:(?<=sed under the )|(?<=sed under a ))(?!terms |license )(?:[a-z\d.]+ ){1,5}?license",
}

# Known sentence patterns by identifier.
SENTENCE_PATTERNS = {
    "UNLICENSE": r"free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": r"(?<!not )(?:dedicated to|released into|placed in|this work is in) the public domain",
    "MIT_PERMISSION": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"this permission notice shall be included in all copies",
    "ISC_PERMISSION": r"distribute this software for any purpose with or without fee is hereby granted provided",
    "BSD_PERMISSION": r"redistribution and use in source and binary forms",
    "BSD_SOURCE": r"redistributions of source code must retain",
    "BSD_BINARY": r"redistributions in binary form must reproduce",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products",
    "COMPLIANCE": r"except in compliance with the license",
    "SEE_LICENSE": r"(?:obtain|received) a copy of the(?= license| <)|see the(?= license for| <[^>]*> for)",
    "NO_WARRANTY": r"as is[^<\[]{0,80}? warrant[a-z]+|without any warranty",
    "NO_LIABILITY": r"in no event [^<\[]{0,120}? liable",
    "RIGHTS_RESERVED": r"(?<!not )all rights reserved",
    "COPYRIGHT": r"copyright(?: c)? \d{4}",
}

# Applied in order; each rule consumes the identifiers it matches. A trailing ? marks an identifier as optional,
# and {} is a placeholder for the first identifier's version. License names are SPDX identifiers where one exists.
LICENSE_RULES = (
    ("SPDX", "{}"),
    (
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT NO_WARRANTY? NO_LIABILITY?",
        "BSD-4-Clause",
    ),
    (
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT NO_WARRANTY? NO_LIABILITY?",
        "BSD-3-Clause",
    ),
    ("BSD_PERMISSION BSD_SOURCE BSD_BINARY NO_WARRANTY? NO_LIABILITY?", "BSD-2-Clause"),
    *((f"BSD_{n}", f"BSD-{n}-Clause") for n in (2, 3, 4)),
    ("BSD", "BSD"),
    ("MIT_PERMISSION MIT_NOTICE NO_WARRANTY? NO_LIABILITY?", "MIT"),
    ("MIT_PERMISSION NO_WARRANTY NO_LIABILITY?", "MIT-0"),
    ("MIT", "MIT"),
    ("ISC_PERMISSION NO_WARRANTY? NO_LIABILITY?", "ISC"),
    ("ISC", "ISC"),
    ("APACHE COMPLIANCE? SEE_LICENSE? NO_WARRANTY? SEE_LICENSE?", "Apache-{}"),
    *(
        (
            f"{name}_LATER NO_WARRANTY? SEE_LICENSE? SEE_LICENSE?",
            f"{name}-{{}}-or-later",
        )
        for name in _GNU_LICENSES
    ),
    *(
        (f"{name} NO_WARRANTY? SEE_LICENSE? SEE_LICENSE?", f"{name}-{{}}-only")
        for name in _GNU_LICENSES
    ),
    *(
        (f"{name}_ANY", f"{name}-{min_version}-or-later")
        for name, (_, min_version) in _GNU_LICENSES.items()
    ),
    ("MPL", "MPL-{}"),
    ("EPL", "EPL-{}"),
    ("ARTISTIC", "Artistic-{}"),
    ("CC_BY_NC_ND", "CC-BY-NC-ND-{}"),
    ("CC_BY_NC_SA", "CC-BY-NC-SA-{}"),
    ("CC_BY_NC", "CC-BY-NC-{}"),
    ("CC_BY_ND", "CC-BY-ND-{}"),
    ("CC_BY_SA", "CC-BY-SA-{}"),
    ("CC_BY", "CC-BY-{}"),
    ("CC_ZERO", "CC0-1.0"),
    ("UNLICENSE", "Unlicense"),
    ("PUBLIC_DOMAIN", "Public-Domain"),
    ("OTHER", "Unrecognised"),
    ("RIGHTS_RESERVED", "All-Rights-Reserved"),
)

# License name patterns by usage category, strictest first. A document gets the first that matches any of its licenses.
USAGE_PATTERNS = {
    "reserved": r"^All-Rights-Reserved$",
    "restricted": r"-N[CD]\b",
    "copyleft": r"^(?:[AL]?GPL|GFDL|MPL|EPL|Artistic|CC-BY-SA)\b",
    "unknown": r"^(?!MIT|ISC$|0?BSD|Apache\b|CC-BY(?:-\d|$)|CC0-|Unlicense$|Public-Domain$)",
    "permissive": r".",
}
