"""Licence detection by sentence matching.

Each text is split into sentences, which are normalised and replaced by the identifiers of the known
licence sentences they contain. Rules then rewrite sequences of identifiers to licences. They are
applied in order, so a longer notice takes precedence over a shorter one that it contains. The scan
is a single expression per row, with no shuffle or Python UDF.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    array_union,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from sunledger.llm.frames import clean_text, evaluate_once, with_struct_fields

_GRANT_VERBS = "licensed|licenses this file to you|released|distributed|available|published|provided"
_GRANT_PATTERN = f"(?:(?:{_GRANT_VERBS}|modify it|modify this document) under|governed by|subject to)"
# The lazy group skips an earlier licence in a list.
_GRANT_PREFIX = (
    _GRANT_PATTERN + " (?:the terms of )?(?:[a-z0-9. ]{1,120}? (?:or|and) )??"
)
_GRANT_PREFIX += "(?:either (?:of )?)?(?:the |an? )?"
_END_OF_NAME = r"(?: style| like)?(?= licenses?\b| or | and | *$)"
_GNU_VERSION = (
    r"(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_CC_TERMS = "(by(?: nc)?(?: sa| nd)?(?: [1-4][.][05])?)"
_DATE = "(?:[0-9]+ )?[a-z]+ [0-9]{4}"

# A negated grant, and the marker that replaces it during normalisation.
_NEGATED_GRANT_PATTERN = (
    rf"\b(?:not|never|no longer|[a-z]+n t) (?!only )(?:[a-z]+ ){{0,2}}{_GRANT_PATTERN}"
)
_NEGATION_MARKER = "DENIED"

# Phrases from the closing sentences of full licence texts.
_LICENSE_END_SENTENCES = (
    "limitations under the license",
    "how to apply and follow the gnu agpl",
    "if this is what you want to do use the gnu",
    "that s all there is to it",
    "authorization for you to choose that version for the library",
    "to permit their use in free software",
    "this package is provided as is",
    "use the text of this exhibit a",
    "with secondary licenses as defined by the mozilla public license",
)

# Patterns for well-known licence notices in normalised text. A group captures the variant or version.
KNOWN_SENTENCES = {
    "apache": _GRANT_PREFIX
    + r"apache (?:software )?(?:license )?(?:version |v ?)?2(?:\.0)?",
    "agpl": _GRANT_PREFIX
    + f"(?:gnu )?(?:affero general public license |agpl ?){_GNU_VERSION}3",
    "lgpl-2": _GRANT_PREFIX
    + "(?:gnu )?(?:(?:library|lesser) general public license |lgpl ?)"
    f"{_GNU_VERSION}2(?:[.]0)?(?![.])",
    "lgpl-2.1": _GRANT_PREFIX
    + f"(?:gnu )?(?:lesser general public license |lgpl ?){_GNU_VERSION}2[.]1",
    "lgpl-3": _GRANT_PREFIX
    + f"(?:gnu )?(?:lesser general public license |lgpl ?){_GNU_VERSION}3",
    "gpl": _GRANT_PREFIX
    + f"(?:gnu )?(?:general public license |gpl ?){_GNU_VERSION}([123])",
    "any-gpl": _GRANT_PREFIX + "(?:gnu )?(?:general public license|gpl)",
    "gfdl": _GRANT_PREFIX
    + f"(?:gnu )?(?:free documentation license |g?fdl ?){_GNU_VERSION}(1[.][123])",
    "or-later": "or (?:(?:at your option )?any later version|later license)",
    "mpl": "(?:subject to|the terms of|under) (?:the )?(?:mozilla public license|mpl) "
    r"(?:version |v ?)?(1\.1|2\.0)",
    "cc": _GRANT_PREFIX + f"cc {_CC_TERMS}",
    "cc0": _GRANT_PREFIX + "cc ?(?:0|zero)",
    "mit": _GRANT_PREFIX + f"mit{_END_OF_NAME}",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc": _GRANT_PREFIX + f"isc{_END_OF_NAME}",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "bsd": _GRANT_PREFIX + "bsd ([234]) clause",
    "any-bsd": _GRANT_PREFIX + f"(?:new |modified |simplified )?bsd{_END_OF_NAME}",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense": _GRANT_PREFIX + "unlicense",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "as-is": "(?:the|this) software is provided (?:by [a-z0-9 ]{1,200} )?as is",
    "artistic": _GRANT_PREFIX + "artistic license",
    "artistic-intent": "state the conditions under which a package may be copied",
    "reserved": "all rights reserved",
    "negated": _NEGATION_MARKER,
    "apache-title": r"^apache license version 2\.0 january 2004",
    "agpl-title": "^gnu affero general public license version 3 19 november 2007",
    "gpl-title": f"^gnu general public license version ([123]) {_DATE}",
    "lgpl-title": f"^gnu (?:library|lesser) general public license version ([23]) {_DATE}",
    "lgpl-2.1-title": f"^gnu lesser general public license version 2[.]1 {_DATE}",
    "gfdl-title": f"^gnu free documentation license version (1[.][123]) {_DATE}",
    "mpl-title": r"^mozilla public license version (1\.1|2\.0)(?= 1 definitions|$)",
    "cc0-title": r"^(?:cc legal code )?cc0 1\.0 universal",
    "text-end": f"(?:{'|'.join(_LICENSE_END_SENTENCES)})",
}

# A named licence that matches no known pattern, either standalone or listed after a known one.
_NON_NAME_LOOKAHEAD = r"(?!(?:this|that|same|its|laws?|licenses?)\b)"
_ARTICLE = (
    f"(?:the terms (?:and conditions )?of )?+(?:the |an? )?+{_NON_NAME_LOOKAHEAD}"
)
_UNKNOWN_LICENSE_PATTERN = rf"\b(?:licensed under {_ARTICLE}|{_GRANT_PATTERN} {_ARTICLE}(?:\S+ ){{1,6}}license)"
_UNKNOWN_IN_LIST_PATTERN = rf"^(?: license)? (?:or|and) the {_NON_NAME_LOOKAHEAD}(?:\S+ ){{1,4}}(?:license|clause)"

# Every known sentence or tag contains one of these, so texts and sentences without any are skipped.
_LICENSE_KEYWORDS = (
    "licen",
    "under",
    "later",
    "permission",
    "redistribution",
    "software",
    "terms",
    "reserved",
)
_LICENSE_KEYWORDS += (
    "governed",
    "cc0",
    "all there",
    "authorization",
    "package",
    "exhibit",
)

# The start of an SPDX tag, or of a package metadata line with a single licence id.
_TAG_PATTERN = r"spdx-license-identifier:|(?m:^[ \t#*]*+license:(?= *[\w.+-]+ *$))"
# A licence id in a tag: either the first, or one joined to the previous match by AND or OR.
_TAG_VALUE_PATTERN = (
    rf"(?:{_TAG_PATTERN}|\G(?!^)[ )]+(?:or|and)\b)[ \t(]*([\w.+-]+)(?: with \S+)?"
)
_TAG_SENTENCE = "TAG licensed under {} license"

# Maps spelling variants to their canonical form.
_SPELLING_REPLACEMENTS = {
    "licence": "license",
    "creative commons": "cc",
    "attribution": "by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:ative)?s": "nd",
}

# Terminal punctuation followed by whitespace (except after "v" or a list number), or a blank line.
_SENTENCE_END = r"(?<!\bv|[\s*#][0-9])[.!?](?=\s)|\n[ \t\r]*\n"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """A sequence of consecutive sentences that identifies a licence.

    ``name?`` is optional, ``name=pattern`` captures the sentence's variant, and ``$1`` in the
    licence refers to that variant. ``...`` consumes the rest of a full licence text, including any
    licences that it quotes, provided its closing sentence appears before another title.
    """

    license: str
    category: str
    sentences: str


_BSD = "reserved? bsd-grant bsd-source bsd-binary"

_REST_OF_TEXT = r"(?:(?:(?!-title=|\[).){0,2000}?<text-end=>)?"

# Within a few sentences of a licence, "all rights reserved" is treated as part of a copyright line.
_NEARBY = "(?:-|<reserved=>|<text-end=>){0,6}"
_COPYRIGHT_LINE = (
    rf"<reserved=>(?={_NEARBY}(?:\[|<unknown))|(?<=\]){_NEARBY}<reserved=>"
)
_ALL_RIGHTS_RESERVED_RULE = Rule("All-Rights-Reserved", "proprietary", "reserved")

RULES = (
    Rule("Apache-2.0", "permissive", "apache-title ..."),
    Rule("AGPL-3.0", "copyleft", "agpl-title ..."),
    Rule("GPL-$1.0", "copyleft", "gpl-title=[123] ..."),
    Rule("LGPL-$1.0", "copyleft", "lgpl-title=[23] ..."),
    Rule("LGPL-2.1", "copyleft", "lgpl-2.1-title ..."),
    Rule("GFDL-$1", "copyleft", "gfdl-title=[^>]+ ..."),
    Rule("MPL-$1", "copyleft", "mpl-title=[^>]+ ..."),
    Rule("CC0-1.0", "public-domain", "cc0-title"),
    Rule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement? as-is?"
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement as-is?"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} as-is?"),
    Rule("BSD-$1-Clause", "permissive", "bsd=[234]"),
    Rule("BSD", "permissive", "any-bsd"),
    Rule("MIT", "permissive", "reserved? mit-grant mit-notice as-is?"),
    Rule("MIT", "permissive", "mit"),
    Rule("ISC", "permissive", "isc-grant as-is?"),
    Rule("ISC", "permissive", "isc"),
    Rule("Apache-2.0", "permissive", "apache"),
    Rule("AGPL-3.0-or-later", "copyleft", "agpl or-later"),
    Rule("AGPL-3.0", "copyleft", "agpl"),
    Rule("LGPL-2.0-or-later", "copyleft", "lgpl-2 or-later"),
    Rule("LGPL-2.0", "copyleft", "lgpl-2"),
    Rule("LGPL-2.1-or-later", "copyleft", "lgpl-2.1 or-later"),
    Rule("LGPL-2.1", "copyleft", "lgpl-2.1"),
    Rule("LGPL-3.0-or-later", "copyleft", "lgpl-3 or-later"),
    Rule("LGPL-3.0", "copyleft", "lgpl-3"),
    Rule("GPL-$1.0-or-later", "copyleft", "any-gpl? gpl=[123] or-later"),
    Rule("GPL-$1.0", "copyleft", "any-gpl? gpl=[123]"),
    Rule("GPL", "copyleft", "any-gpl"),
    Rule("GFDL-$1-or-later", "copyleft", "gfdl=[^>]+ or-later"),
    Rule("GFDL-$1", "copyleft", "gfdl=[^>]+"),
    Rule("MPL-$1", "copyleft", "mpl=[^>]+"),
    Rule("Artistic-1.0", "copyleft", "artistic-intent ..."),
    Rule("Artistic", "copyleft", "artistic"),
    Rule("CC-$1", "restricted", "cc=BY-N[CD][^>]*"),
    Rule("CC-$1", "copyleft", "cc=BY-SA[^>]*"),
    Rule("CC-$1", "permissive", "cc=BY[^>]*"),
    Rule("CC0-1.0", "public-domain", "cc0"),
    Rule("Unlicense", "public-domain", "unlicense-grant"),
    Rule("Unlicense", "public-domain", "unlicense"),
    Rule("$1", "unknown", "tag=[^>]+"),
)


def scan_licenses(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the full ``text`` of each row for licences and add the following columns.

    - ``licenses``: the distinct licences, in order of appearance.
    - ``license_category``: the most restrictive of their ``CATEGORIES``; null without a licence.
    - ``unmatched_sentences``: known sentences that no rule consumed, for manual review. These
      include ``negated``, for a negated grant, and ``unknown-license``.

    Every licence in an ``SPDX-License-Identifier`` tag is reported, whether joined by AND or OR; an
    id that matches no rule is listed in uppercase. Unknown licences have the category ``unknown``.
    "All rights reserved" is reported only when no licence is declared nearby.

    Null or empty text gives empty lists. Rows are processed independently, so duplicates get equal
    results and empty input gives an empty result. Existing columns with these names are replaced.
    """
    text = lower(clean_text("text"))
    identifiers = evaluate_once(
        text,
        lambda lower_text: when(
            _has_license_keyword(lower_text), _extract_sentence_identifiers(lower_text)
        ),
    )
    rules_applied = regexp_replace(
        reduce(_apply_rule, rules, identifiers), _COPYRIGHT_LINE, ""
    )
    rewritten = coalesce(_apply_rule(rules_applied, _ALL_RIGHTS_RESERVED_RULE), lit(""))
    return with_struct_fields(docs, evaluate_once(rewritten, _extract_findings))


def _has_license_keyword(lower_text: Column) -> Column:
    return reduce(
        operator.or_, [lower_text.contains(keyword) for keyword in _LICENSE_KEYWORDS]
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and version numbers, and mark negated grants."""
    normalised = regexp_replace(sentence, r"(gpl-[0-9.]+)\+", "$1 or later")
    normalised = regexp_replace(normalised, r"(?<![0-9])\.|\.(?![0-9])", " ")
    normalised = regexp_replace(normalised, r"[^\p{L}0-9.]+", " ")
    for spelling, canonical in _SPELLING_REPLACEMENTS.items():
        normalised = regexp_replace(normalised, spelling, canonical)
    return trim(regexp_replace(normalised, _NEGATED_GRANT_PATTERN, _NEGATION_MARKER))


def _identify_sentence(sentence: Column) -> Column:
    """Return ``<name=VARIANT>`` for each match in a normalised sentence, in order, or ``-`` if none."""

    def format_variant(words: Column) -> Column:
        return upper(translate(words, " ", "-"))

    def match_pattern(name: str, sentence_pattern: str) -> Column:
        # The empty group supplies an empty variant for patterns without a capture group.
        pattern = rf"\b{sentence_pattern}\b()"
        variant = format_variant(regexp_extract(sentence, pattern, 1))
        length = F.length(regexp_extract(sentence, pattern, 0))
        match_struct = struct(
            (regexp_instr(sentence, lit(pattern)) + length).alias("end"),
            concat(lit(f"<{name}="), variant, lit(">")).alias("identifier"),
        )
        return when(sentence.rlike(pattern), match_struct)

    def resolve_identifiers(matches: Column) -> Column:
        tag = regexp_extract(sentence, f"^{_TAG_SENTENCE.format('(.+)')}$", 1)
        remainder = substr(sentence, coalesce(array_max(matches["end"]), lit(1)))
        is_unknown_tag = (tag != "") & ~remainder.rlike(r"^(\.0)?( only)?( license)?$")
        known_ids = array_join(matches["identifier"], "")
        unknown_id = lit("<unknown-license=>")
        return (
            when(is_unknown_tag, format_string("<tag=%s>", format_variant(tag)))
            .when(
                remainder.rlike(_UNKNOWN_IN_LIST_PATTERN), concat(known_ids, unknown_id)
            )
            .when(known_ids != "", known_ids)
            .when(sentence.rlike(_UNKNOWN_LICENSE_PATTERN), unknown_id)
            .otherwise("-")
        )

    match_results = array(
        *[match_pattern(name, pattern) for name, pattern in KNOWN_SENTENCES.items()]
    )
    return evaluate_once(array_sort(array_compact(match_results)), resolve_identifiers)


def _extract_sentence_identifiers(lower_text: Column) -> Column:
    def get_identifiers(sentence: Column) -> Column:
        return when(
            _has_license_keyword(sentence),
            evaluate_once(_normalise_sentence(sentence), _identify_sentence),
        ).otherwise("-")

    tags_expanded = regexp_replace(
        lower_text, _TAG_VALUE_PATTERN, f"\n\n{_TAG_SENTENCE.format('$1')}\n\n"
    )
    has_tag = lower_text.contains("spdx") | lower_text.contains("license:")
    text = when(has_tag, tags_expanded).otherwise(lower_text)
    sentences = F.filter(split(text, _SENTENCE_END), lambda part: part.rlike(r"\p{L}"))
    return array_join(transform(sentences, get_identifiers), "")


def _apply_rule(identifiers: Column, rule: Rule) -> Column:
    def to_pattern(sentence: str) -> str:
        if sentence == "...":
            return _REST_OF_TEXT
        if sentence.endswith("?"):
            return f"(?:<{sentence[:-1]}=>)?"
        name, _, variant = sentence.partition("=")
        return f"<{name}=({variant})>" if variant else f"<{name}=>"

    rule_pattern = "".join(map(to_pattern, rule.sentences.split()))
    return regexp_replace(
        identifiers, rule_pattern, f"[{rule.license} {rule.category}]"
    )


def _extract_findings(rewritten: Column) -> Column:
    def extract_distinct(pattern: str) -> Column:
        return array_distinct(regexp_extract_all(rewritten, lit(pattern)))

    detected_categories = array_union(
        extract_distinct(r" ([^\]]+)\]"), extract_distinct("<(unknown)-license=")
    )
    ordered_categories = array_intersect(lit(list(CATEGORIES)), detected_categories)
    return struct(
        extract_distinct(r"\[(\S+) ").alias("licenses"),
        try_element_at(ordered_categories, lit(-1)).alias("license_category"),
        extract_distinct("<(?!text-end=)([^=]+)=").alias("unmatched_sentences"),
    )
