"""Licence recognition: known licence sentences, then ordered rules over their sequence.

A text is cut into sentences; those that mention licensing are normalised and get
the names of all patterns they fit. A pattern uses up its words, the more specific
ones first, so that a Lesser GPL is not also reported as a GPL. The names in text
order are matched against the rules, fullest wording first, and a match uses up its
names, so that a three-clause text is not also reported as a two-clause one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentences with one of these speak of licensing, whether or not a pattern knows them.
LICENSING = r"(?i)licen[sc]e|copyright|rights reserved|warrant|redistribut|permission|public domain|liable|endorse"
# Only sentences with one of these, or with a licence's own name, can belong to a licence.
MENTIONS = LICENSING + r"|gpl|\bcc[ -]?(?:by|0)|creative commons|\bmpl|apache|\bbsd\b|(?-i:\bMIT\b)|as is\b"
# Ends of sentences, but not the full stop of "v. 2.0", and blank lines.
SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n"
UNKNOWN = "unknown"
# What may stand between a licence's name and its version: no other licence, and no name already found.
GAP = r"(?:(?! licen[sc]e\b)[^<]){0,200}?"

# Name of a licence wording, and a pattern for it in lower case with single spaces and no punctuation.
SENTENCES = [
    ("cc_by_nc_sa", r"(cc|creative commons) (by|attribution) (nc|noncommercial|non commercial) (sa|sharealike)"),
    ("cc_by_nc_nd", r"(cc|creative commons) (by|attribution) (nc|noncommercial|non commercial) (nd|noderivatives)"),
    ("cc_by_nc", r"(cc|creative commons) (by|attribution) (nc|noncommercial|non commercial)"),
    ("cc_by_sa", r"(cc|creative commons) (by|attribution) (sa|sharealike|share alike)"),
    ("cc_by_nd", r"(cc|creative commons) (by|attribution) (nd|noderivatives|no derivatives)"),
    ("cc_by", r"(cc|creative commons) (by|attribution)"),
    ("cc0", r"cc0|creative commons zero"),
    ("agpl_3", rf"affero general public license{GAP}\b(version|v) ?3|\bagpl ?(version|v)? ?3"),
    ("lgpl_3", rf"(lesser|library) general public license{GAP}\b(version|v) ?3|\blgpl ?(version|v)? ?3"),
    ("lgpl_2_1", rf"(lesser|library) general public license{GAP}\b(version|v) ?2 1|\blgpl ?(version|v)? ?2 1"),
    ("gpl_3", rf"general public license{GAP}\b(version|v) ?3|\bgpl ?(version|v)? ?3"),
    ("gpl_2", rf"general public license{GAP}\b(version|v) ?2|\bgpl ?(version|v)? ?2"),
    ("gpl_any", r"gnu general public license|\bgpl\b"),
    ("apache_2_grant", rf"apache license{GAP}\b(version|v) ?2|\bapache (license )?(version |v)?2\b"),
    ("apache_condition", r"you may not use this file except in compliance with the license"),
    ("apache_copy", r"you may obtain a copy of the license"),
    ("apache_warranty", r"distributed under the license is distributed on an as is basis"),
    ("mpl_2", rf"mozilla public license{GAP}\b(version |v ?)?2\b|\bmpl ?(version|v)? ?2"),
    ("mit_name", r"\bmit licen[sc]e\b|\blicense mit\b|\bunder (the )?mit\b"),
    ("mit_grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit_notice", r"copyright notice and this permission notice shall be included"),
    ("as_is_software", r"the software is provided as is"),
    ("isc_grant", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd_grant", r"redistribution and use in source and binary forms"),
    ("bsd_source", r"redistributions of source code must retain"),
    ("bsd_binary", r"redistributions in binary form must reproduce"),
    ("bsd_endorse", r"may be used to endorse or promote products"),
    ("bsd_warranty", r"this software is provided by [^<]*? as is"),
    ("bsd_3_name", r"\b(3|three) clause bsd|\bbsd (3|three) clause"),
    ("bsd_2_name", r"\b(2|two) clause bsd|\bbsd (2|two) clause"),
    ("unlicense", r"free and unencumbered software released into the public domain"),
    ("liability", r"in no event shall [^<]*? be liable"),
    ("all_rights", r"all rights reserved"),
    ("copyright", r"^copyright\b|\bcopyright c\b|\bcopyright [12][0-9]{3}"),
]
# Licence, and the sequence of sentence names that states it; the first rule that fits wins.
RULES = [
    ("Apache-2.0", "apache_2_grant( apache_condition)?( apache_copy)?( apache_warranty)?"),
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorse( bsd_warranty)?( liability)?"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary( bsd_warranty)?( liability)?"),
    ("BSD-3-Clause", "bsd_3_name"),
    ("BSD-2-Clause", "bsd_2_name"),
    ("MIT", "(mit_name )?mit_grant( mit_notice)?( as_is_software)?( liability)?"),
    ("MIT", "mit_name"),
    ("ISC", "isc_grant( as_is_software)?( liability)?"),
    ("AGPL-3.0", "agpl_3"),
    ("LGPL-3.0", "lgpl_3"),
    ("LGPL-2.1", "lgpl_2_1"),
    ("GPL-3.0", "gpl_3"),
    ("GPL-2.0", "gpl_2"),
    ("GPL", "gpl_any"),
    ("MPL-2.0", "mpl_2"),
    ("CC-BY-NC-SA", "cc_by_nc_sa"),
    ("CC-BY-NC-ND", "cc_by_nc_nd"),
    ("CC-BY-NC", "cc_by_nc"),
    ("CC-BY-SA", "cc_by_sa"),
    ("CC-BY-ND", "cc_by_nd"),
    ("CC-BY", "cc_by"),
    ("CC0-1.0", "cc0"),
    ("Unlicense", "unlicense"),
    ("All-rights-reserved", "(copyright )?all_rights"),
]


def licence_sentences(text: Column) -> Column:
    """Names of the text's licence wordings in order; `unknown` for a licensing sentence that fits no pattern."""

    def names(sentence: Column) -> Column:
        left = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
        for label, pattern in SENTENCES:
            left = F.regexp_replace(left, pattern, f"<{label.upper()}>")  # no pattern has capitals
        found = F.transform(F.regexp_extract_all(left, F.lit("<([A-Z0-9_]+)>"), F.lit(1)), F.lower)
        unknown = F.when(sentence.rlike(LICENSING), F.array(F.lit(UNKNOWN))).otherwise(F.array().cast("array<string>"))
        return F.when(left.contains("<"), found).otherwise(unknown)

    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(MENTIONS))
    return F.when(text.rlike(MENTIONS), F.flatten(F.transform(sentences, names))).otherwise(F.array().cast("array<string>"))


def licences(sentence_names: Column) -> Column:
    """Distinct licences that the sentence names state, in the order of the rules; empty if none."""
    rules = F.array(*(F.struct(F.lit(n).alias("licence"), F.lit(f" {s}(?= )").alias("names")) for n, s in RULES))
    start = F.struct(
        F.concat(F.lit(" "), F.array_join(sentence_names, " "), F.lit(" ")).alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def apply(state: Column, rule: Column) -> Column:
        left = F.regexp_replace(state["left"], rule["names"], F.lit(" ."))
        found = F.when(left != state["left"], F.array_append(state["found"], rule["licence"])).otherwise(state["found"])
        return F.struct(left.alias("left"), found.alias("found"))

    found = F.aggregate(rules, start, apply, lambda state: F.array_distinct(state["found"]))
    return F.when(F.size(sentence_names) > 0, found).otherwise(F.array().cast("array<string>"))
