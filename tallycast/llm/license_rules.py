"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Patterns are matched against normalised sentences: lowercased, with "license" in its American spelling, and reduced to
words and version numbers separated by single spaces. A pattern's capture group, if any, captures the version.
"""

from typing import NamedTuple

# Ordered from most to least restrictive. Unknown licenses rank high because they could prohibit any use.
CATEGORIES = (
    "proprietary",
    "unknown",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)
(
    PROPRIETARY,
    UNKNOWN,
    NON_COMMERCIAL,
    NO_DERIVATIVES,
    COPYLEFT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
) = CATEGORIES


class LicenseRule(NamedTuple):
    """Maps a sequence of sentence IDs to a license. ``ID?`` is optional; ``ID:*`` captures the version for ``{}``."""

    license: str
    category: str
    sequence: str


class LicenseRuleSet(NamedTuple):
    """The keywords, patterns and rules used to detect licenses.

    ``sentences`` maps sentence IDs to patterns. Every match must contain one of the prefilter keywords in ``cues``.
    ``signs`` are (pattern, replacement) pairs that convert symbols to words before punctuation is stripped.
    ``rewrites`` are then applied to the normalised sentence, and may insert semicolons to split it into clauses.
    """

    cues: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    signs: tuple[tuple[str, str], ...] = ()
    rewrites: tuple[tuple[str, str], ...] = ()


_NEGATIONS = (
    "not",
    "not be",
    "not been",
    "not yet",
    "not dual",
    "never",
    "no longer",
    "neither",
    "nor",
)
_NOT_NEGATED = "".join(f"(?<!{negation} )" for negation in _NEGATIONS)
_GRANT_VERB = f"{_NOT_NEGATED}(?:licensed|released|distributed|published|available|modify it) under"
_ARTICLE = "(?: either| both)?+(?: of)?+(?: the terms of)?+(?: (?:the|an?)(?= ))?+"
_GRANT = _GRANT_VERB + _ARTICLE
_VERSION = r" ?(?:version|v)? ?(\d(?:\.\d)?)"
_GNU_VERSION = rf"(?: as published by the free software foundation)?(?: either)?{_VERSION}(?: of the license)?"

# Name patterns for the GNU licenses and the Creative Commons variants.
_GNU = {
    "AGPL": "(?:affero general public license|agpl)",
    "LGPL": "(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:general public license|gpl)",
}
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_SA = " (?:sa|share ?alike)"
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (_NC + _ND, NON_COMMERCIAL),
    "CC-BY-NC-SA": (_NC + _SA, NON_COMMERCIAL),
    "CC-BY-NC": (_NC, NON_COMMERCIAL),
    "CC-BY-ND": (_ND, NO_DERIVATIVES),
    "CC-BY-SA": (_SA, COPYLEFT),
    "CC-BY": ("", PERMISSIVE),
}

# Patterns for each license's name as it appears in a grant.
_LICENSE_NAME_PATTERNS = {
    "MIT": "mit",
    "ISC": "isc",
    "BSD-3": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD": "bsd(?! [23] clause)",
    "APACHE": f"apache(?: software)?(?: license)?(?:{_VERSION})?",
    "MPL": f"(?:mozilla public license|mpl)(?:{_VERSION})?",
    "EPL": f"(?:eclipse public license|epl)(?:{_VERSION})?",
    **{
        name: f"(?:gnu )?{pattern}(?:{_GNU_VERSION})?" for name, pattern in _GNU.items()
    },
    **{
        name: rf"(?:cc by|creative commons attribution){terms}(?!(?:{_NC}|{_ND}|{_SA})\b)(?:{_VERSION})?"
        for name, (terms, _) in _CREATIVE_COMMONS.items()
    },
    "CC0": "(?:cc0|creative commons (?:zero|cc0))",
    "UNLICENSE": "unlicense",
}
_ANY_LICENSE_NAME = f"(?:{'|'.join(_LICENSE_NAME_PATTERNS.values())})".replace(
    r"(\d", r"(?:\d"
)

_SENTENCE_PATTERNS = {
    "COPYRIGHT": r"copyright (?:c |copyright )?\d{4}",
    "ALL-RIGHTS": "all rights reserved",
    "AS-IS": "(?:software|program) is provided (?:by (?:\\w+ ){1,8})?as is",
    "NO-WARRANTY": "distributed in the hope that it will be useful but without any warranty",
    "MIT-PERMISSION": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT-NOTICE": "the above copyright notice and this permission notice shall be included in all copies",
    "ISC-PERMISSION": "permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "BSD-PERMISSION": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD-SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD-BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD-ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD-ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "APACHE-COMPLIANCE": "you may not use this file except in compliance with the license",
    "APACHE-COPY": "you may obtain a copy of the license at",
    "UNENCUMBERED": "this is free and unencumbered software",
    "PUBLIC-DOMAIN": f"{_NOT_NEGATED}(?:released|placed|dedicated) (?:into|in|to) the public domain",
    **{name: f"{_GRANT} {pattern}" for name, pattern in _LICENSE_NAME_PATTERNS.items()},
    "OR-LATER": r"(?:v?\d(?:\.\d)?|license|[al]?gplv?\d) or (?:at your option )?(?:any )?later",
    # Exclude "under the license" and "under one or more agreements", which refer to other terms and are not grants.
    "OTHER": (
        rf"(?:{_NOT_NEGATED}licensed under|{_GRANT_VERB}(?={_ARTICLE}(?<!under)(?: \S+){{1,4}} license\b)){_ARTICLE}"
        rf" (?!(?:{_ANY_LICENSE_NAME}|license|one or more)\b)\S+"
    ),
}

_LICENSE_PREFIXES = (
    r"(?:mit|isc|bsd|apache|[me]pl|[al]?gpl(?:v?\d)?|gnu|cc0?|creative)\b"
)
_SYMBOL_REPLACEMENTS = (
    ("n['’]t", " not"),
    (r"(?<=\d)\+", " or later "),
    (
        rf'spdx\Wlicense\Widentifier|licenses?"?\s{{0,3}}[:=](?=\W{{0,4}}{_LICENSE_PREFIXES})',
        " licensed under ",
    ),
    (rf"(?<!gnu)[,/](?=\s{{0,3}}(?:the )?{_LICENSE_PREFIXES})", " or "),
)

# Move a leading version after its license name, and split multi-license grants into one clause per license.
_REWRITES = (
    ("subject to the terms of (?=the (?:mozilla|mpl))", "licensed under "),
    (
        r"(version \d(?:\.\d)?(?: or (?:any )?later)?) of ((?:the )?"
        + _ANY_LICENSE_NAME
        + ")",
        "$2 $1",
    ),
    (
        rf"((?:\b{_GRANT_VERB}|\G(?!\A)).{{0,120}}?) (?:and or|and|or)(?: under)?"
        rf"(?={_ARTICLE} {_ANY_LICENSE_NAME}(?:\z| (?:licenses?|only|and|or|at|with)\b|(?<=\d|license)\b))",
        "$1;licensed under",
    ),
)

# Order matters: the first matching rule consumes its sentences, so longer rules must precede those they contain.
_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "BSD-PERMISSION BSD-SOURCE BSD-BINARY BSD-ADVERTISING BSD-ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "BSD-PERMISSION BSD-SOURCE BSD-BINARY BSD-ENDORSEMENT AS-IS?",
    ),
    LicenseRule(
        "BSD-2-Clause", PERMISSIVE, "BSD-PERMISSION BSD-SOURCE BSD-BINARY AS-IS?"
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "BSD-3"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "BSD-2"),
    LicenseRule("BSD", PERMISSIVE, "BSD"),
    LicenseRule("MIT", PERMISSIVE, "MIT-PERMISSION MIT-NOTICE AS-IS?"),
    LicenseRule("MIT", PERMISSIVE, "MIT"),
    LicenseRule("ISC", PERMISSIVE, "ISC-PERMISSION AS-IS"),
    LicenseRule("ISC", PERMISSIVE, "ISC"),
    LicenseRule("Apache-{}", PERMISSIVE, "APACHE:* APACHE-COMPLIANCE? APACHE-COPY?"),
    LicenseRule("Apache", PERMISSIVE, "APACHE"),
    LicenseRule("MPL-{}", COPYLEFT, "MPL:*"),
    LicenseRule("EPL-{}", COPYLEFT, "EPL:*"),
    *(
        LicenseRule(
            f"{name}-{{}}-or-later", COPYLEFT, f"{name}:* OR-LATER NO-WARRANTY?"
        )
        for name in _GNU
    ),
    *(
        LicenseRule(f"{name}-{{}}-only", COPYLEFT, f"{name}:* NO-WARRANTY?")
        for name in _GNU
    ),
    *(LicenseRule(name, COPYLEFT, name) for name in (*_GNU, "MPL", "EPL")),
    *(
        LicenseRule(f"{name}-{{}}", category, f"{name}:*")
        for name, (_, category) in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseRule(name, category, name)
        for name, (_, category) in _CREATIVE_COMMONS.items()
    ),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "CC0"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNENCUMBERED PUBLIC-DOMAIN?"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE PUBLIC-DOMAIN?"),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "PUBLIC-DOMAIN"),
    LicenseRule("LicenseRef-Unknown", UNKNOWN, "OTHER"),
    LicenseRule("LicenseRef-All-Rights-Reserved", PROPRIETARY, "ALL-RIGHTS"),
)

_KEYWORDS = (
    "licen",
    "under",
    "terms",
    "later",
    "copyright",
    "©",
    "reserved",
    "provided",
    "warrant",
    "permission",
    "redistribut",
    "advertising",
    "endorse",
    "unencumbered",
    "domain",
)

COMMON_LICENSES = LicenseRuleSet(
    _KEYWORDS, _SENTENCE_PATTERNS, _RULES, _SYMBOL_REPLACEMENTS, _REWRITES
)
