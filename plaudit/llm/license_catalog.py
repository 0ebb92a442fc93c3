"""Sentence patterns and matching rules for license detection.

The wording comes from the licenses' public texts and standard notices. License names are SPDX
identifiers where available.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "unknown",
    "copyleft",
    "permissive",
    "public-domain",
)
(
    PROPRIETARY,
    NON_COMMERCIAL,
    NO_DERIVATIVES,
    UNKNOWN,
    COPYLEFT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
) = CATEGORIES


class Rule(NamedTuple):
    """Maps an ordered, space-separated sequence of sentence ids to a license and its category."""

    sequence: str
    license: str
    category: str


@dataclass(frozen=True)
class Catalog:
    """``sentences`` maps identifiers to patterns over normalized sentences, and ``rules`` apply in order.

    Every pattern match must contain one of the ``keywords``, because sentences without one are filtered out.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


_KEYWORDS = (
    *("licen", "right", "permission", "distribut", "releas", "publish"),
    *("available", "provided", "governed", "domain", "endorse"),
)

_GRANT_PATTERN = (
    "(?:(?<!not )(?<!never )(?:licensed|released|distributed|published|available|provided) under|governed by"
    "|spdx license identifier|^license)(?: the terms of)?(?: the| an?)?"
)
_VERSION_PREFIX = "(?: version | v ?| )"

_STANDARD_TEXTS = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included in all copies",
    "IscGrant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    ),
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "Unlicense": "this is free and unencumbered software released into the public domain",
    "PublicDomain": "(?:(?<!unencumbered software )released into|dedicated to|this work is in) the public domain",
    "RightsReserved": "all rights reserved",
}

# Licenses that notices reference by name, as (name pattern, versions, category).
_FAMILIES = {
    "MIT": ("mit", [], PERMISSIVE),
    "ISC": ("isc", [], PERMISSIVE),
    "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", [], PERMISSIVE),
    "BSD-3-Clause": ("bsd 3 clause|3 clause bsd|new bsd", [], PERMISSIVE),
    "Apache": ("apache(?: software)?", ["1.1", "2.0"], PERMISSIVE),
    "BSL": ("boost software|bsl", ["1.0"], PERMISSIVE),
    "MPL": ("mozilla public|mpl", ["1.1", "2.0"], COPYLEFT),
    "EPL": ("eclipse public|epl", ["1.0", "2.0"], COPYLEFT),
    "GPL": ("(?:gnu )?(?:general public|gpl)", ["2.0", "3.0"], COPYLEFT),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
        ["2.0", "2.1", "3.0"],
        COPYLEFT,
    ),
    "AGPL": ("(?:gnu )?(?:affero general public|agpl)", ["3.0"], COPYLEFT),
    "GFDL": ("gnu free documentation|gfdl", ["1.2", "1.3"], COPYLEFT),
    "CC0": ("(?:creative commons )?cc0|creative commons zero", ["1.0"], PUBLIC_DOMAIN),
}
_GNU_FAMILIES = ("GPL", "LGPL", "AGPL", "GFDL")

# Creative Commons conditions in addition to attribution, most restrictive first.
_CC_CONDITIONS = {
    "NC": ("nc|non ?commercial", NON_COMMERCIAL),
    "ND": ("nd|no ?deriv(?:ative)?s", NO_DERIVATIVES),
    "SA": ("sa|share ?alike", COPYLEFT),
}
_CC_VARIANTS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def _build_cc_families() -> dict[str, tuple[str, list[str], str]]:
    no_extra_conditions = "(?! (?:{})\\b)".format(
        "|".join(pattern for pattern, _ in _CC_CONDITIONS.values())
    )
    families = {}
    for variant in _CC_VARIANTS:
        conditions = "".join(f" (?:{_CC_CONDITIONS[name][0]})" for name in variant)
        category = _CC_CONDITIONS[variant[0]][1] if variant else PERMISSIVE
        name_pattern = (
            f"(?:cc by|creative commons attribution){conditions}{no_extra_conditions}"
        )
        families["-".join(["CC-BY", *variant])] = (name_pattern, _CC_VERSIONS, category)
    return families


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0|(?! [0-9]\\b))" if minor == "0" else f"{major} {minor}"


def _build_standard_catalog() -> Catalog:
    sentences = _STANDARD_TEXTS | {
        "OrLater": "(?<=[0-9] |license )or(?: at your option)?(?: any)? later"
    }
    rules = [
        Rule("BsdGrant BsdSource BsdBinary BsdEndorsement", "BSD-3-Clause", PERMISSIVE),
        Rule("BsdGrant BsdSource BsdBinary", "BSD-2-Clause", PERMISSIVE),
        Rule("MitGrant MitNotice", "MIT", PERMISSIVE),
        Rule("IscGrant", "ISC", PERMISSIVE),
        Rule("Unlicense", "Unlicense", PUBLIC_DOMAIN),
    ]
    grant = f"(?:{_GRANT_PATTERN}|(?:it under|subject to) the terms of the(?=(?: \\w+){{1,4}} license))"
    for family, (name_pattern, versions, category) in (
        _FAMILIES | _build_cc_families()
    ).items():
        notice_pattern = f"{grant} (?:{name_pattern})(?: license)?+(?: as published by the free software foundation)?+(?: either)?+"
        version_patterns = {
            f"{family}-{version}": f"(?:{_VERSION_PREFIX}|v){_version_pattern(version)}\\b"
            for version in versions
        }
        version_patterns[family] = "".join(
            f"(?!{pattern})" for pattern in version_patterns.values()
        )
        for name, version_pattern in version_patterns.items():
            sentences[name] = notice_pattern + version_pattern
            if family in _GNU_FAMILIES and name != family:
                rules.append(Rule(f"{name} OrLater", f"{name}-or-later", category))
            rules.append(Rule(name, name, category))

    # Immediately before a grant, "all rights reserved" is only the end of the copyright notice.
    prefixed_rules = [
        rule._replace(sequence=f"RightsReserved {rule.sequence}") for rule in rules
    ]
    ordered_rules = [
        *itertools.chain.from_iterable(zip(prefixed_rules, rules)),
        Rule("PublicDomain", "Public-Domain", PUBLIC_DOMAIN),
        Rule("RightsReserved", "All-Rights-Reserved", PROPRIETARY),
    ]
    return Catalog(_KEYWORDS, sentences, ordered_rules)


STANDARD_CATALOG = _build_standard_catalog()
