"""Licence sentence patterns, and the rules that identify a licence from a sequence of matches.

Sentence patterns are written for normalised sentences: lower case, American spelling, and single
spaces instead of punctuation, so that "CC BY-NC 4.0" becomes "cc by nc 4 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Prefilter: every known sentence contains one of these stems, so other sentences are skipped.
KEYWORDS = (
    "licen right under subject governed distribut permission domain software".split()
)


class LicenceRule(NamedTuple):
    """A rule that matches consecutive ``sentences``. A trailing ``?`` marks one as optional."""

    licence: str
    terms: str
    sentences: tuple[str, ...]


def _version_pattern(major: int, minor: int = 0) -> str:
    return rf"(?:version |v ?)?{major}" + (
        f" {minor}" if minor else r"(?: 0|(?! \d\b))"
    )


def _gnu_family_pattern(variant: str, acronym: str) -> str:
    return rf"(?:gnu )?(?:{variant}general public license(?: {acronym})?|{acronym})"


def _gnu_pattern(variant: str, acronym: str, major: int, minor: int = 0) -> str:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return f"{_gnu_family_pattern(variant, acronym)}{publisher} ?{_version_pattern(major, minor)}"


def _creative_commons_pattern(*elements: str) -> str:
    long_forms = {
        "nc": "non ?commercial",
        "nd": "no ?deriv(?:ative)?s",
        "sa": "share ?alike",
    }
    suffix = "".join(f" (?:{element}|{long_forms[element]})" for element in elements)
    return f"(?:cc by|creative commons (?:attribution|by)){suffix}"


_OR_LATER_PATTERN = "(?: of the license)? or(?: at your option)?(?: any)? later"
_LESSER_PATTERN = "(?:lesser|library) "

# Maps each SPDX identifier (or licence family, if unversioned) to its terms and name pattern.
# Where two names share a prefix, the longer must come first.
NAMED_LICENCES = {
    "AGPL-3.0-or-later": (
        "copyleft",
        _gnu_pattern("affero ", "agpl", 3) + _OR_LATER_PATTERN,
    ),
    "AGPL-3.0-only": ("copyleft", _gnu_pattern("affero ", "agpl", 3)),
    "AGPL": ("copyleft", _gnu_family_pattern("affero ", "agpl")),
    "Apache-2.0": (
        "permissive",
        rf"apache(?: software)?(?: license)? {_version_pattern(2)}",
    ),
    "Apache": ("permissive", "apache(?: software)? license"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    "BSD": ("permissive", "bsd(?: style)? licenses?"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
    "CC-BY-NC-ND": ("non_commercial", _creative_commons_pattern("nc", "nd")),
    "CC-BY-NC-SA": ("non_commercial", _creative_commons_pattern("nc", "sa")),
    "CC-BY-NC": ("non_commercial", _creative_commons_pattern("nc")),
    "CC-BY-ND": ("no_derivatives", _creative_commons_pattern("nd")),
    "CC-BY-SA": ("copyleft", _creative_commons_pattern("sa")),
    "CC-BY": ("permissive", _creative_commons_pattern()),
    "CC0-1.0": ("public_domain", "cc0|creative commons (?:zero|cc0)"),
    "EPL-2.0": (
        "weak_copyleft",
        rf"(?:eclipse public license|epl) {_version_pattern(2)}",
    ),
    "GFDL": ("copyleft", "gnu free documentation license|gfdl"),
    "GPL-2.0-or-later": ("copyleft", _gnu_pattern("", "gpl", 2) + _OR_LATER_PATTERN),
    "GPL-2.0-only": ("copyleft", _gnu_pattern("", "gpl", 2)),
    "GPL-3.0-or-later": ("copyleft", _gnu_pattern("", "gpl", 3) + _OR_LATER_PATTERN),
    "GPL-3.0-only": ("copyleft", _gnu_pattern("", "gpl", 3)),
    "GPL": ("copyleft", _gnu_family_pattern("", "gpl")),
    "ISC": ("permissive", "isc"),
    "LGPL-2.1-or-later": (
        "weak_copyleft",
        _gnu_pattern(_LESSER_PATTERN, "lgpl", 2, 1) + _OR_LATER_PATTERN,
    ),
    "LGPL-2.1-only": ("weak_copyleft", _gnu_pattern(_LESSER_PATTERN, "lgpl", 2, 1)),
    "LGPL-3.0-or-later": (
        "weak_copyleft",
        _gnu_pattern(_LESSER_PATTERN, "lgpl", 3) + _OR_LATER_PATTERN,
    ),
    "LGPL-3.0-only": ("weak_copyleft", _gnu_pattern(_LESSER_PATTERN, "lgpl", 3)),
    "LGPL": ("weak_copyleft", _gnu_family_pattern(_LESSER_PATTERN, "lgpl")),
    "MIT": ("permissive", "mit|expat"),
    "MPL-2.0": (
        "weak_copyleft",
        rf"(?:mozilla public license|mpl) {_version_pattern(2)}",
    ),
    "MPL": ("weak_copyleft", "mozilla public license|mpl"),
    "Unlicense": ("public_domain", "unlicense"),
}

# Phrases that grant a licence, as opposed to merely mentioning one.
_GRANT_PATTERN = (
    "(?:(?<!not )(?:licensed|released|distributed|published|provided|available|modify it) under"
    "|subject to|governed by)(?: the terms(?: and conditions)? of)?(?: the| an?)? "
    "|spdx license identifier |^license "
)


def _granted_licence_pattern(name_pattern: str) -> str:
    """Build a regex for a name after a grant, directly or as in "under MIT and the GPL"."""
    conjunction_pattern = rf"(?:and|or)(?: under)?(?: the| an?)? (?:{name_pattern})(?<=(?:{_GRANT_PATTERN}).{{1,200}})"
    return f"(?:{_GRANT_PATTERN})(?:{name_pattern})|{conjunction_pattern}"


# Maps each sentence id to a pattern for its distinctive phrase in the standard licence texts.
SENTENCE_PATTERNS = {
    **{
        f"under_{name}": _granted_licence_pattern(pattern)
        for name, (_, pattern) in NAMED_LICENCES.items()
    },
    "under_other": r"(?<!not )licensed under|(?<!not )released under(?= .{0,80}\blicense\b)",
    "copyright": r"copyright(?: c)? \d{4}",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "unencumbered": "this is free and unencumbered software",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "no_warranty": "(?:the|this) software is provided(?: by .{1,80}?)? as is",
}

_NOTICE_SENTENCES = ("copyright?", "rights_reserved?")
_BSD_SENTENCES = (*_NOTICE_SENTENCES, "bsd_grant", "bsd_source", "bsd_binary")

# At each sentence, the first matching rule wins and consumes its sentences. A longer BSD text thus
# does not also match a shorter one, and "all rights reserved" just before a grant is not reported.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_SENTENCES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenceRule("BSD-3-Clause", "permissive", (*_BSD_SENTENCES, "bsd_endorsement")),
    LicenceRule("BSD-2-Clause", "permissive", _BSD_SENTENCES),
    LicenceRule("MIT", "permissive", (*_NOTICE_SENTENCES, "mit_grant", "mit_notice")),
    LicenceRule(
        "MIT-0", "permissive", (*_NOTICE_SENTENCES, "mit_grant", "no_warranty")
    ),
    LicenceRule("ISC", "permissive", (*_NOTICE_SENTENCES, "isc_grant", "no_warranty")),
    LicenceRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenceRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    *[
        LicenceRule(name, terms, (*_NOTICE_SENTENCES, f"under_{name}"))
        for name, (terms, _) in NAMED_LICENCES.items()
    ],
    LicenceRule("Public-Domain", "public_domain", ("public_domain",)),
    *[
        LicenceRule("Unknown", "unknown", (*_NOTICE_SENTENCES, grant))
        for grant in (
            "under_other",
            "mit_grant",
            "isc_grant",
            "bsd_grant",
            "zlib_grant",
        )
    ],
    LicenceRule("All-Rights-Reserved", "reserved", ("copyright?", "rights_reserved")),
)
