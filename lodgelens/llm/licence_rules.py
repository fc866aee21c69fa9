"""Sentence patterns for licence detection, and rules that map their sequences to licences."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

CATEGORIES = ("permissive", "copyleft", "restricted")
"""Licence categories, ordered from least to most restrictive."""


class Rule(NamedTuple):
    """A licence's SPDX identifier, its category, and the ordered sentence ids that match it."""

    licence: str
    category: str
    sentences: tuple[str, ...]


class Rulebook(NamedTuple):
    """Regular expressions for normalised sentences, keyed by id, and rules in precedence order.

    Only sentences that contain one of the lowercase ``keywords`` are matched.
    """

    keywords: tuple[str, ...]
    sentences: Mapping[str, str]
    rules: tuple[Rule, ...]


_KEYWORDS = (
    *("licen", "copyright", "reserved", "permission", "redistribut", "software"),
    *("gpl", "commons", "cc0", "cc by", "cc-by"),
)

# Phrases from the licence texts, lowercased and with non-alphanumeric runs replaced by a space.
_CLAUSES = {
    "reserved": "all rights reserved",
    "as_is": "(?:the|this) software is provided (?:by .{1,200} )?as is",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_notice": "the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "or_later": "or (?:at your option )?(?:any )?later",
}
_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD, "bsd_advertising", "bsd_endorsement", "as_is"),
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement", "as_is")),
    Rule("BSD-2-Clause", "permissive", (*_BSD, "as_is")),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice", "as_is")),
    Rule("MIT-0", "permissive", ("mit_grant", "as_is")),
    Rule("ISC", "permissive", ("isc_grant", "isc_notice", "as_is")),
    Rule("0BSD", "permissive", ("isc_grant", "as_is")),
    Rule("Unlicense", "permissive", ("unlicense",)),
)

# The prefix of a licence notice, followed by each licence's category and name pattern.
_LICENSED_UNDER = (
    "(?:(?<!not )(?:licensed|released|distributed|published|available|modify it) under"
    "|subject to|spdx license identifier)(?: the terms of)?(?: the| an?)?"
)
_LICENCE_NAMES = {
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Apache-2.0": (
        "permissive",
        "apache(?: software)?(?: license)? (?:version |v ?)?2",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd)"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd)"),
    "CC0-1.0": ("permissive", "(?:creative commons )?cc0"),
    "MPL-2.0": ("copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2"),
}
_GNU_FAMILIES = {
    "GPL": ("", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) ", ("2.1", "3.0")),
    "AGPL": ("affero ", ("3.0",)),
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_VARIANTS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _default_rulebook() -> Rulebook:
    sentences = dict(_CLAUSES)
    rules = list(_TEXT_RULES)

    def register_notice(licence: str, pattern: str) -> str:
        sentence_id = f"under_{licence.lower()}"
        sentences[sentence_id] = f"{_LICENSED_UNDER} {pattern}"
        return sentence_id

    for licence, (category, pattern) in _LICENCE_NAMES.items():
        rules.append(Rule(licence, category, (register_notice(licence, pattern),)))
    for family, (prefix, versions) in _GNU_FAMILIES.items():
        title = f"(?:gnu )?(?:{prefix}general public license|{family.lower()})"
        for version in versions:
            version_pattern = version.removesuffix(".0").replace(".", " ")
            notice_id = register_notice(
                f"{family}-{version}",
                f"{title}(?: [a-z ]{{0,80}}version)? ?v?{version_pattern}",
            )
            rules.append(
                Rule(
                    f"{family}-{version}-or-later", "copyleft", (notice_id, "or_later")
                )
            )
            rules.append(Rule(f"{family}-{version}-only", "copyleft", (notice_id,)))
    for variant, category in _CC_VARIANTS.items():
        title = " ".join(
            ["(?:cc|creative commons)", *map(_CC_TERMS.get, variant.split("-"))]
        )
        for version in _CC_VERSIONS:
            licence = f"CC-{variant}-{version}"
            notice_id = register_notice(licence, f"{title} {version.replace('.', ' ')}")
            rules.append(Rule(licence, category, (notice_id,)))

    # By convention, "all rights reserved" directly before a licence does not override that licence.
    prefixed_rules = [
        rule._replace(sentences=("reserved", *rule.sentences)) for rule in rules
    ]
    reserved_rule = Rule("LicenseRef-All-Rights-Reserved", "restricted", ("reserved",))
    return Rulebook(_KEYWORDS, sentences, (*prefixed_rules, *rules, reserved_rule))


RULEBOOK = _default_rulebook()
