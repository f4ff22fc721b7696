"""Sentence patterns found in licence notices, and the rules that map sequences of them to licences.

Patterns are matched against normalised text: lowercased, with "licence" replaced by "license" and each
run of non-alphanumeric characters replaced by a single space. Licences are named by SPDX identifier.
"""

_VERSION = "(?:version |ver |v ?)?"
_GRANT = "(?:licensed|released|distributed|available|provided|published|offered|covered|governed|subject)"
_UNDER = f"(?:{_GRANT} (?:under|by|to) (?:the terms (?:and conditions )?of )?(?:the |an? )?|license (?:identifier )?)"
_GNU = f"(?:general public license|gpl)(?: gpl| as published by the free software foundation)?(?: either)? ?{_VERSION}"
_COMMONS = "(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:s|atives|ative works))"
_COMMONS_TERMS = (
    f"{_COMMONS}(?: {_NON_COMMERCIAL})?(?: {_SHARE_ALIKE}| {_NO_DERIVATIVES})?"
)


def _build_licence_name_pattern(name: str) -> str:
    """Build a regex that matches `name` only in a licensing context, such as "MIT license" or "released under MIT"."""
    return f"{_UNDER}(?:{name})|(?:{name}) licensed?"


def _build_gnu_version_pattern(version: str) -> str:
    return f"[al]?{_GNU}{version}|version {version} of the gnu"


# Maps sentence identifiers to regexes. If a sentence matches several, they are ordered by match
# position, with ties broken by the order below.
SENTENCE_PATTERNS = {
    "all_rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "public_domain": "(?:released|placed|dedicated|work is|file is|code is) (?:in|into|to) the public domain",
    "mit_name": _build_licence_name_pattern("mit|expat"),
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "as_is": "(?:software|work) is provided (?:by .{0,120} )?as is|distributed on an as is basis",
    "isc_name": _build_licence_name_pattern("isc"),
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "boost_name": "boost software license|bsl 1 0",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "zlib_name": _build_licence_name_pattern("zlib"),
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense": f"free and unencumbered software released into the public domain|{_UNDER}unlicense",
    "bsd_2_name": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "bsd_3_name": "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    "bsd_name": _build_licence_name_pattern("bsd(?: style)?"),
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions? of source code must retain",
    "bsd_binary": "redistributions? in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_name": f"{_UNDER}apache|apache (?:software |2 0 |2 )?license",
    "apache_2": f"(?<=apache )(?:software )?(?:license )?{_VERSION}2",
    "apache_1_1": f"(?<=apache )(?:software )?(?:license )?{_VERSION}1 1",
    "mpl_2": f"(?:mozilla public license|mpl) {_VERSION}2",
    "mpl_1_1": f"(?:mozilla public license|mpl) {_VERSION}1 1",
    "epl_2": f"(?:eclipse public license|epl) {_VERSION}2",
    "epl_1": f"(?:eclipse public license|epl) {_VERSION}1",
    "gnu_pointer": "(?:see|received a copy of) the gnu",
    "agpl_name": f"affero general public license|{_build_licence_name_pattern('agpl')}|agpl ?v?3",
    "lgpl_name": f"(?:lesser|library) general public license|{_build_licence_name_pattern('lgpl')}|lgpl ?v?[23]",
    "gpl_name": f"(?<!affero |lesser |library )general public license|{_build_licence_name_pattern('(?:gnu )?gpl')}|gpl ?v?[23]",
    "gnu_3": _build_gnu_version_pattern("3"),
    "gnu_2_1": _build_gnu_version_pattern("2 1"),
    "gnu_2": _build_gnu_version_pattern("2(?! 1)"),
    "or_later": "or (?:at your option )?any later version|(?<=[0-9] )or later",
    "cc_zero": "cc0|creative commons zero",
    "cc_by": _COMMONS,
    "cc_nc": f"{_COMMONS} {_NON_COMMERCIAL}",
    "cc_sa": f"{_COMMONS}(?: {_NON_COMMERCIAL})? {_SHARE_ALIKE}",
    "cc_nd": f"{_COMMONS}(?: {_NON_COMMERCIAL})? {_NO_DERIVATIVES}",
    "cc_4": f"{_COMMONS_TERMS}(?: license)? {_VERSION}4 0",
    "cc_3": f"{_COMMONS_TERMS}(?: license)? {_VERSION}3 0",
}

# Case-insensitive prefilter: every sentence above contains one of these. Other sentences are never normalised.
KEYWORDS = (
    "licen",
    "reserv",
    "vorbehalt",
    "droits",
    "permission",
    "public",
    "distribut",
    "provided",
    "misrepresent",
    "advertising",
    "endorse",
    "apache",
    "bsd",
    "bsl",
    "gnu",
    "gpl",
    "mpl",
    "epl",
    "later",
    "commons",
    "cc",
    "under",
    "governed",
    "covered",
    "subject",
)

# Sentences that match this but none of the patterns above are reported for manual review.
LEGAL_WORDING_PATTERN = (
    "licen[cs](?:e|es|ed|ing)|permission is (?:hereby )?granted|redistributions?"
)

_GNU_VERSIONS = (
    ("AGPL-3.0", "agpl_name", "gnu_3"),
    ("LGPL-3.0", "lgpl_name", "gnu_3"),
    ("LGPL-2.1", "lgpl_name", "gnu_2_1"),
    ("LGPL-2.0", "lgpl_name", "gnu_2"),
    ("GPL-3.0", "gpl_name", "gnu_3"),
    ("GPL-2.0", "gpl_name", "gnu_2"),
)
_COMMONS_VARIANTS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")

# (licence, identifier sequence) pairs, where "?" marks an optional identifier. Rules are applied in order
# and consume the sentences they match, so longer variants come first. A None rule reports no licence.
RULES = (
    *[(None, f"gnu_pointer {name}") for name in ("agpl_name", "lgpl_name", "gpl_name")],
    (
        "BSD-4-Clause",
        "bsd_name? bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    (
        "BSD-3-Clause",
        "bsd_name? bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    ("BSD-2-Clause", "bsd_name? bsd_grant bsd_source bsd_binary as_is?"),
    ("BSD-3-Clause", "bsd_name? bsd_3_name bsd_name?"),
    ("BSD-2-Clause", "bsd_name? bsd_2_name bsd_name?"),
    ("BSD", "bsd_name"),
    ("MIT", "mit_grant mit_condition as_is?"),
    ("MIT-0", "mit_grant as_is"),
    ("MIT", "mit_name"),
    ("ISC", "isc_grant as_is?"),
    ("ISC", "isc_name"),
    ("BSL-1.0", "boost_name? boost_grant"),
    ("BSL-1.0", "boost_name"),
    ("Zlib", "as_is? zlib_grant zlib_origin"),
    ("Zlib", "zlib_name"),
    ("Unlicense", "unlicense public_domain?"),
    ("Apache-2.0", "apache_name apache_2"),
    ("Apache-1.1", "apache_name apache_1_1"),
    ("Apache", "apache_name"),
    ("MPL-2.0", "mpl_2"),
    ("MPL-1.1", "mpl_1_1"),
    ("EPL-2.0", "epl_2"),
    ("EPL-1.0", "epl_1"),
    *[
        (f"{licence}-or-later", f"{name} {version} or_later")
        for licence, name, version in _GNU_VERSIONS
    ],
    *[
        (f"{licence}-only", f"{name} {version}")
        for licence, name, version in _GNU_VERSIONS
    ],
    *[
        (f"{licence}-only", f"{version} {name}")
        for licence, name, version in _GNU_VERSIONS
    ],
    ("AGPL", "agpl_name"),
    ("LGPL", "lgpl_name"),
    ("GPL", "gpl_name"),
    ("CC0-1.0", "public_domain? cc_zero public_domain?"),
    *[
        (
            f"CC-{variant}{suffix}",
            " ".join(f"cc_{term.lower()}" for term in variant.split("-")) + version,
        )
        for variant in _COMMONS_VARIANTS
        for suffix, version in (("-4.0", " cc_4"), ("-3.0", " cc_3"), ("", ""))
    ],
    ("LicenseRef-Public-Domain", "public_domain"),
)

# Applied only if no rule above finds a licence, because open licences often begin with the same wording.
FALLBACK_RULE = ("LicenseRef-All-Rights-Reserved", "all_rights_reserved")
