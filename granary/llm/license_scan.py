"""Licences named in texts, recognised sentence by sentence.

Each sentence is normalised and mapped to the known licence sentences in it.
Rules then look for ordered sequences of those sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.columns import pinned

_VERSION = r",? (?:as published by the free software foundation[,;]? )?(?:either )?(?:version |v\.? ?)"
_BY, _NC = r"(?:cc[ -]by|attribution)", r"[ -](?:nc|non-?commercial)"
_SA, _ND = r"[ -](?:sa|share-?alike)", r"[ -](?:nd|no-?deriv\w*)"
# Names of licences in normalised sentences, each with a word that any sentence with that name has.
NAMES = {
    "apache2": ("apache", r"apache(?: license)?,?[ -](?:version )?v?2"),
    "gpl3": ("gpl|general public", rf"(?:gnu general public license{_VERSION}3|(?<![al])gpl[ -]?v?3)"),
    "gpl2": ("gpl|general public", rf"(?:gnu general public license{_VERSION}2|(?<![al])gpl[ -]?v?2)"),
    "lgpl": ("gpl|general public", r"(?:gnu lesser general public license|lgpl)"),
    "agpl3": ("gpl|general public", r"(?:gnu affero general public license|agpl)"),
    "mpl2": ("mpl|mozilla", r"(?:mozilla public license,? (?:version |v\.? ?)?2|mpl[ -]2)"),
    "ccbyncsa": ("cc.by|attribution", _BY + _NC + _SA),
    "ccbyncnd": ("cc.by|attribution", _BY + _NC + _ND),
    "ccbync": ("cc.by|attribution", rf"{_BY}{_NC}(?!{_SA}|{_ND})"),
    "ccbysa": ("cc.by|attribution", _BY + _SA),
    "ccbynd": ("cc.by|attribution", _BY + _ND),
    "ccby": ("cc.by|attribution", rf"(?:cc[ -]by|creative commons attribution|attribution(?= \d))(?!{_NC}|{_SA}|{_ND})"),
    "cc0": ("cc0|public domain", r"(?:cc0|public domain dedication)"),
    "mit": ("mit", r"\bmit(?: license|$|(?= (?:or|and) ))"),
    "bsd3": ("bsd", r"(?:bsd[ -]3[ -]clause|3-clause bsd)"),
    "bsd2": ("bsd", r"(?:bsd[ -]2[ -]clause|2-clause bsd)"),
}
# A name counts where something is licensed under it, after a licence tag, or as the title of the licence's text.
_GRANT = (r"(?:licen[sc]ed|released|available|distribute[ds]?|published|provided|covered|modify|used?)\b.{0,120}?\bunder\b"
          r"|(?:under|subject to) the terms|\blicen[sc]e(?:-identifier)? ?:")
_TITLE = r"^\W*(?:creative commons )?(?:%s)(?!.* (?:is|are|was|has|can|does|requires) )"
# Known sentences of licence texts, written likewise.
SENTENCES = {
    "reserved": ("rights reserved", r"all rights reserved"),
    "mitgrant": ("permission is", r"permission is hereby granted, free of charge"),
    "notice": ("copyright notice", r"(?:above|this) copyright notice and this permission notice shall be included"),
    "bsdgrant": ("redistribution", r"redistribution and use in source and binary forms"),
    "bsdnames": ("the name of", r"neither the name of .* may be used to endorse"),
    "asis": ("is provided", r"(?:software|work) is provided (?:by .{1,200}? )?\W{0,2}as is"),
}
# Licence and the sentences that prove it, in this order with others allowed between.
RULES = {
    "Apache-2.0": ["apache2"], "GPL-3.0": ["gpl3"], "GPL-2.0": ["gpl2"], "LGPL": ["lgpl"],
    "AGPL-3.0": ["agpl3"], "MPL-2.0": ["mpl2"], "CC-BY-NC-SA": ["ccbyncsa"], "CC-BY-NC-ND": ["ccbyncnd"],
    "CC-BY-NC": ["ccbync"], "CC-BY-SA": ["ccbysa"], "CC-BY-ND": ["ccbynd"], "CC-BY": ["ccby"], "CC0-1.0": ["cc0"],
    "MIT": ["mit"], "BSD-3-Clause (by name)": ["bsd3"], "BSD-2-Clause (by name)": ["bsd2"],
    "MIT (full text)": ["mitgrant", "notice", "asis"],
    "BSD-3-Clause": ["bsdgrant", "bsdnames", "asis"],
    "BSD-2-Clause": [r"bsdgrant(?: (?!bsdnames )\w+)*? asis"],
    # The copyright line of a BSD or MIT text reserves the rights that the next sentence grants.
    "Proprietary": ["reserved(?! (?:bsdgrant|mitgrant) )"],
}
_HINT = "(?i)" + "|".join(dict.fromkeys(hint for hint, _ in [*NAMES.values(), *SENTENCES.values()]))


def _sentence_ids(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"\s+", " "))

    def known(s: Column) -> Column:
        named = [F.when(s.rlike(name) & (s.rlike(_GRANT) | s.rlike(_TITLE % name)), F.lit(key)) for key, (_, name) in NAMES.items()]
        return F.array_compact(F.array(*named, *[F.when(s.rlike(text), F.lit(key)) for key, (_, text) in SENTENCES.items()]))
    return pinned(F.regexp_replace(plain, r"[.;]$", ""), known)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, the licence sentences of each whole text in order, and the ``licenses`` they prove.

    NULL texts and texts without licence sentences have empty lists.
    """
    # Sentences run on over line ends, in source files behind comment signs, but not over blank lines.
    lines = F.regexp_replace(F.coalesce("text", F.lit("")), r"\r?\n[ \t]*+(?:(?:[*#;%]++|//++|--++)[ \t]*+)?", "\n")
    sentences = F.filter(F.split(lines, r"\n\n+|(?<=[.!?])\s++(?!\d)"), lambda s: s.rlike(_HINT))
    found = docs.select("doc_id", F.flatten(F.transform(sentences, _sentence_ids)).alias("sentences"))
    order = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    return found.withColumn("licenses", pinned(order, lambda ids: F.filter(F.array(*[
        F.when(ids.rlike(" .*".join(f"(?<= ){s}(?= )" for s in rule)), F.lit(name))
        for name, rule in RULES.items()]), lambda name: name.isNotNull())))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
