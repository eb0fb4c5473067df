"""Sentence patterns for licence notices, and rules that map sequences of them to licences.

Patterns are Java regular expressions applied to normalised sentences: lower case, "licence"
replaced by "license", punctuation removed except inside version numbers, and single spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Prefilter: every known sentence contains one of these stems, so other sentences are skipped.
KEYWORDS = (
    "licen|right|permi|distribut|warrant|endorse|advertising|provided|commons|domain"
    "|under|subject|governed|covered|confidential|cc.?(?:by|0)"
)


@dataclass(frozen=True)
class SentencePattern:
    """A named pattern for a known sentence.

    If `versioned`, the identifier is `name:2.0` when a version follows the match, and `name:2.0+`
    when the sentence also allows later versions.
    """

    name: str
    pattern: str
    versioned: bool = False


@dataclass(frozen=True)
class LicenseRule:
    """Maps a sequence of consecutive identifiers among a text's matched sentences to a licence.

    A trailing `?` marks an identifier as optional, and `{v}` captures a version to substitute
    into the licence name.
    """

    license: str
    category: str
    sequence: str


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches a licence name only after a grant phrase such as "subject to"."""
    grant_phrase = (
        r"\b(?:under|subject to|governed by|covered by|license identifier)|^license"
    )
    return rf"(?:{grant_phrase}) (?:\S+ ){{0,16}}?(?:{name_pattern})\b"


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    extra_terms = r" (?:nc|nd|sa|non ?commercial|no ?deriv\w*|share ?alike)\b"
    return rf"\b(?:cc by{short_suffix}|creative commons attribution{long_suffix})\b(?!{extra_terms})"


_NC = " non ?commercial"
_ND = r" no ?deriv\w*"
_SA = " share ?alike"

# Licences granted by name in a single sentence, mapped to (category, sentence pattern).
_VERSIONED_LICENSES = {
    "AGPL": ("copyleft", _grant_pattern("affero general public license|agpl")),
    "LGPL": (
        "copyleft",
        _grant_pattern("(?:lesser|library) general public license|lgpl"),
    ),
    "GPL": (
        "copyleft",
        _grant_pattern("(?<!lesser |library |affero )(?:general public license|gpl)"),
    ),
    "GFDL": ("copyleft", _grant_pattern("free documentation license|gfdl")),
    "MPL": ("copyleft", _grant_pattern("mozilla public license|mpl")),
    "EPL": ("copyleft", _grant_pattern("eclipse public license|epl(?= v? ?[12])")),
    "Apache": (
        "permissive",
        _grant_pattern(r"apache(?: software)? license|apache(?= v? ?\d)"),
    ),
    "Artistic": (
        "permissive",
        _grant_pattern(r"artistic license(?= (?:version |v ?)?\d)"),
    ),
    "BSL": ("permissive", _grant_pattern("boost software license|bsl(?= 1.0)")),
    "CC-BY-NC-ND": ("restricted", _creative_commons_pattern(" nc nd", _NC + _ND)),
    "CC-BY-NC-SA": ("restricted", _creative_commons_pattern(" nc sa", _NC + _SA)),
    "CC-BY-NC": ("restricted", _creative_commons_pattern(" nc", _NC)),
    "CC-BY-ND": ("restricted", _creative_commons_pattern(" nd", _ND)),
    "CC-BY-SA": ("copyleft", _creative_commons_pattern(" sa", _SA)),
    "CC-BY": ("permissive", _creative_commons_pattern("", "")),
}
_UNVERSIONED_LICENSES = {
    "MIT": ("permissive", _grant_pattern("(?:mit|expat)(?= license| or | and |$)")),
    "ISC": ("permissive", _grant_pattern("isc(?= license| or | and |$)")),
    "Zlib": ("permissive", _grant_pattern("zlib(?= license| or | and |$)")),
    "BSD-3-Clause": (
        "permissive",
        _grant_pattern("bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ),
    "BSD-2-Clause": (
        "permissive",
        _grant_pattern("bsd 2 clause|(?:2 clause|simplified) bsd"),
    ),
    "BSD": (
        "permissive",
        _grant_pattern("(?<!clause |new |fied )bsd(?: style)? license"),
    ),
    "CC0-1.0": ("public_domain", _grant_pattern("cc0|creative commons zero")),
    "Unlicense": ("public_domain", _grant_pattern("unlicense")),
}
_GNU_LICENSES = ("AGPL", "LGPL", "GPL", "GFDL")

# A sentence that matches this negation grants no licence, regardless of other matches.
DENIAL = SentencePattern(
    "Denial",
    r"\b(?:not|never|no longer|\w+n t) (?:be |been )?"
    r"(?:licensed|released|distributed|available|published|covered) (?:under|by)\b",
)

# If a sentence matches several patterns, their identifiers are emitted in this order.
SENTENCE_PATTERNS = (
    SentencePattern("RightsReserved", r"\ball rights reserved\b"),
    SentencePattern(
        "Confidential",
        r"\b(?:proprietary and confidential|confidential and proprietary)\b",
    ),
    SentencePattern(
        "MitGrant", r"\bpermission is hereby granted free of charge to any person\b"
    ),
    SentencePattern(
        "MitNotice", r"\bnotice and this permission notice .{0,40}shall be included\b"
    ),
    SentencePattern(
        "IscGrant",
        r"\bpermission to use copy modify and (?:or )?distribute this software\b",
    ),
    SentencePattern(
        "IscNotice",
        r"\bcopyright notice and this permission notice appear in all copies\b",
    ),
    SentencePattern(
        "BsdGrant", r"\bredistribution and use in source and binary forms\b"
    ),
    SentencePattern("BsdSource", r"\bredistributions of source code must retain\b"),
    SentencePattern("BsdBinary", r"\bredistributions in binary form must reproduce\b"),
    SentencePattern(
        "BsdAdvertising", r"\ball advertising materials mentioning features\b"
    ),
    SentencePattern("BsdEndorsement", r"\bbe used to endorse or promote products\b"),
    SentencePattern(
        "Unencumbered", r"\bfree and unencumbered software released into\b"
    ),
    SentencePattern(
        "Dedication",
        r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain\b",
    ),
    *(
        SentencePattern(name, pattern, versioned=True)
        for name, (_, pattern) in _VERSIONED_LICENSES.items()
    ),
    *(
        SentencePattern(name, pattern)
        for name, (_, pattern) in _UNVERSIONED_LICENSES.items()
    ),
    SentencePattern(
        "AsIs", r"\bsoftware is provided .{0,80}\bas is\b|\bon an as is basis\b"
    ),
    SentencePattern(
        "NoWarranty", r"\bin the hope that it will be useful but without any warranty\b"
    ),
)

# Fallback for sentences that grant a licence but match none of the patterns above.
UNKNOWN_GRANT = SentencePattern(
    "UnknownGrant", r"\blicensed under\b|\bunder the (?:\S+ ){1,8}license\b"
)

# Rules consume the identifiers they match, so longer sequences must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs"),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice AsIs?"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs"),
    LicenseRule("ISC", "permissive", "IscGrant IscNotice AsIs?"),
    LicenseRule("0BSD", "permissive", "IscGrant AsIs"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered Dedication"),
    LicenseRule("Public-Domain", "public_domain", "Dedication"),
    *(
        LicenseRule(f"{name}-{{v}}-or-later", "copyleft", f"{name}:{{v}}+")
        for name in _GNU_LICENSES
    ),
    *(
        LicenseRule(f"{name}-{{v}}+", category, f"{name}:{{v}}+")
        for name, (category, _) in _VERSIONED_LICENSES.items()
    ),
    *(
        LicenseRule(f"{name}-{{v}}", category, f"{name}:{{v}}")
        for name, (category, _) in _VERSIONED_LICENSES.items()
    ),
    *(
        LicenseRule(name, category, name)
        for name, (category, _) in (_VERSIONED_LICENSES | _UNVERSIONED_LICENSES).items()
    ),
    LicenseRule("Proprietary", "proprietary", "Confidential"),
    *(
        LicenseRule("Unknown", "restricted", f"{prefix}Grant")
        for prefix in ("Mit", "Isc", "Bsd", "Unknown")
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", "RightsReserved"),
)
