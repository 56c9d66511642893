"""Corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from granary.llm.chat_format import conversation_digests, escape, format_turns, text_part, unescape
from granary.llm.decontamination import benchmark_matches
from granary.llm.language_id import fit_profiles, identify_languages, ngram_counts
from granary.llm.license_scan import scan_licenses
from granary.llm.packing import pack
from granary.llm.pii import collisions, pseudonymise
from granary.llm.quality_rules import apply_rules, fit_cutoffs, risk_bound, text_measures
from granary.llm.simhash_dedup import fingerprint_edges, simhash_components
from granary.llm.toxicity import EXACT, MISSPELLED, STEM, FuzzyLexicon, find_terms

ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e a b c d e", "same line\nsame line\n\nother", "é ü # $|",
             "w " * 30_000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_text_measures(spark):
    for row in text_measures(documents(spark, ODD_TEXTS)).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_risk_bound_is_exact():
    assert risk_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-9)
    assert risk_bound(5, 5, 0.05) == 1.0


def test_cutoffs_exist_from_217_good_documents(spark):
    good, junk = "several quite ordinary words in one line of text number", "#### $$$$ words |||| with &&&& many <<<< signs >>>> here"
    measures = text_measures(documents(spark, [f"{good} {i}" for i in range(217)] + [junk]))
    labelled = measures.filter("doc_id < 217").select("doc_id")
    assert fit_cutoffs(measures, labelled.filter("doc_id > 0")) == {}
    kept = apply_rules(measures, fit_cutoffs(measures, labelled)).filter("kept")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(217))


def _groups(edges, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in edges:
        root[find(a)] = find(b)
    groups = defaultdict(set)
    for n in nodes:
        groups[find(n)].add(n)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("limit", [16_384, 2])
def test_fingerprint_links_match_all_pairs(spark, limit):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(20)}
    for value in list(values):
        for _ in range(4):
            for bit in rng.sample(range(63), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = fingerprint_edges(spark.createDataFrame([(v,) for v in values], "fp long"), 4, limit).collect()
    wanted = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert _groups([tuple(e) for e in found], values) == _groups(wanted, values)


def test_near_duplicates_of_odd_texts(spark):
    rows = {r["doc_id"]: r for r in simhash_components(documents(spark, [*ODD_TEXTS, "ONE"])).collect()}
    assert len(rows) == len(ODD_TEXTS) + 1
    assert {rows[i]["fingerprint"] for i in range(3)} == {"0" * 16} and rows[2]["component_id"] == 0
    assert rows[len(ODD_TEXTS)]["component_id"] == 3
    assert simhash_components(documents(spark, ["x"]).limit(0)).count() == 0


def test_packing_has_no_conflicts_and_loses_nothing(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 3, 40, 90, 250]), rng.choice(["a", "a", "b", "c", None]), str(i // 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, n long, source string, cluster string")
    bins, total = defaultdict(list), Counter()
    for r in pack(df, "n", capacity=100, shard_bins=20).collect():
        total[r["doc_id"]] += r["length"]
        if r["bin"] is not None:
            bins[r["shard"], r["bin"]].append(r)
    assert dict(total) == {r[0]: r[1] for r in rows}
    for held in bins.values():
        held.sort(key=lambda r: r["start"])
        assert held[-1]["start"] + held[-1]["length"] <= 100
        assert all(a["start"] + a["length"] == b["start"] for a, b in zip(held, held[1:]))
        sources = [rows[r["doc_id"]][2] for r in held if rows[r["doc_id"]][2]]
        clusters = [rows[r["doc_id"]][3] for r in held]
        assert len(sources) == len(set(sources)) and len(clusters) == len(set(clusters))


def test_chat_round_trip(spark):
    # Made up for the test: texts that imitate control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "<", "a\n<<||>", None]
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in texts if t)
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversation_digests(format_turns(turns.withColumn("parts", text_part(F.col("text"))))).first()
    assert row["n_turns"] == len(texts)
    assert row["loss_chars"] == sum(len(t or "") for t in texts[1::2])


def test_attachments_become_placeholders(spark):
    parts = "array<struct<kind: string, text: string, uri: string, units: long>>"
    df = spark.createDataFrame([(1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 2)])],
                               f"conv_id long, turn long, role string, parts {parts}")
    row = format_turns(df).first()
    assert "see <|image|>" in row["segment"] and row["attachments"] == ["a.png"] and row["n_tokens"] == 513


def test_benchmark_items_found_when_edited(spark):
    words = [f"word{i}" for i in range(60)]
    edited = words[:30] + ["changed"] + words[31:]
    docs = documents(spark, ["intro text " + " ".join(words) + " end", " ".join(edited), " ".join(words[:20]), None, ""])
    bench = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "too short")], "item_id long, text string")
    found = benchmark_matches(docs, bench)
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found.collect()) == [(0, 7, 2), (1, 7, 0)]


def test_personal_data_is_replaced_consistently(spark):
    # Made-up personal data.
    text = "Mail ann@site.com or ANN@site.com, call +1 (017) 555-7713, card 4845168114407329, host 97.51.17.173. Mrs. Smith"
    rows = [r["text"] for r in pseudonymise(documents(spark, [text, text, None, "", "clean 12 text"]), "k").collect()]
    assert rows[0] == rows[1] and rows[2:] == [None, "", "clean 12 text"]
    for secret in ("site.com", "555-7713", "4845168114407329", "97.51.17.173", "Smith"):
        assert secret not in rows[0]
    mails = re.findall(r"\S+@example\.org", rows[0])
    assert len(set(m.strip(",") for m in mails)) == 1 and re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", rows[0])
    numbers = documents(spark, [f"{n:09d}" for n in range(3000)]).withColumn("text", F.concat(F.lit("+49 "), "text"))
    assert pseudonymise(numbers, "k").filter("text like '+49 %'").select("text").distinct().count() == 3000


def test_people_keep_apart_and_whole_names_go(spark):
    # Made-up names.
    texts = ["Mr John Smith", "Mr Peter Smith", "Mr Smith", "Mrs Anna Maria Smith", "Ms A. Smith", "Ms J.R. van Smith",
             "I met Mr Smith. Then I left.", "Mr T. said", "Mr Smith I think", "Mr John F. Smith", "Frau von der Smith"]
    new = [r["text"] for r in pseudonymise(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert not any(re.search(r"Smith|John|Peter|Anna|Maria|A\.|J\.|F\.|van|von", text) for text in new)
    family = new[2].split()[-1]
    assert [(len(new[i].split()), new[i].split()[-1]) for i in (0, 1, 3, 4, 9)] == [(3, family)] * 5, new
    assert len({new[i] for i in (0, 1, 3, 4, 9)}) == 5
    assert new[6] == f"I met Mr {family}. Then I left." and new[8] == f"Mr {family} I think"
    assert re.fullmatch(r"Mr \w{3,}\. said", new[7]) and len(new[10].split()) == 2
    many = documents(spark, [f"Mr {chr(65 + i % 26)}{chr(97 + i // 26)} Smith" for i in range(600)])
    assert collisions(many, "k", 4) > 0
    assert pseudonymise(many, "k").select("text").distinct().count() == 600
    assert pseudonymise(documents(spark, ["Mr" + " Smith" * 50_000]), "k").first()["text"].count(" ") == 2


def test_licenses(spark):
    texts = ["Text.\nLicensed under the Apache License, Version 2.0.", "A licensed driver.", None,
             "Permission is hereby granted, free of charge, to all. The above copyright notice and this permission "
             "notice shall be included. The software is provided \"as is\"."]
    rows = {r["doc_id"]: r["licenses"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert rows == {0: ["Apache-2.0"], 1: [], 2: [], 3: ["MIT (full text)"]}


BSD = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice.
{names}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
GNU = """ * This program is free software{sign} you can redistribute it and/or modify
 * it under the terms of the GNU {name}General Public License as published by
 * the Free Software Foundation{sign} either version {version} of the License, or
 * (at your option) any later version."""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
NOTICES = [
    (BSD.format(names="3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to "
                      "endorse or promote products derived from\n   this software without permission.\n"), "BSD-3-Clause"),
    (BSD.format(names=""), "BSD-2-Clause"),
    (GNU.format(sign=",", name="", version=3), "GPL-3.0"), (GNU.format(sign=";", name="", version=2), "GPL-2.0"),
    (GNU.format(sign=";", name="Lesser ", version=2.1), "LGPL"), (GNU.format(sign=",", name="Affero ", version=3), "AGPL-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was "
     "not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance '
     "with the License.", "Apache-2.0"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007", "GPL-3.0"),
    (CC.format(""), "CC-BY"), (CC.format("-ShareAlike"), "CC-BY-SA"), (CC.format("-NonCommercial"), "CC-BY-NC"),
    (CC.format("-NonCommercial-ShareAlike"), "CC-BY-NC-SA"), ("CC0 1.0 Universal Public Domain Dedication", "CC0-1.0"),
    ("Copyright (c) 2020 The Authors\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
     "of this software, subject to the following conditions:\n\nThe above copyright notice and this permission notice "
     "shall be included in all\ncopies of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
     "KIND.", "MIT (full text)"),
    ("Released under the MIT License.", "MIT"), ("(c) 2020 The Authors. All rights reserved.", "Proprietary"),
]


def test_standard_notices_are_recognised(spark):
    both = "Licensed under the Apache License, Version 2.0 or released under the MIT License."
    texts = [text for text, _ in NOTICES] + [both]
    found = {r["doc_id"]: r["licenses"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {**{i: [name] for i, (_, name) in enumerate(NOTICES)}, len(NOTICES): ["Apache-2.0", "MIT"]}


def test_languages(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "12 !", None)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_profiles(docs)).collect()}
    assert found == {1: "en", 2: "de", 3: "und"}


def test_ngram_counts_match_plain_python():
    text = "Él vio a Ana, y 12 x_y! \U00010400b \u0434\u0430 ana"
    wanted = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        edged = f" {word} "
        wanted.update(edged[i:i + n] for n in (1, 2, 3) for i in range(len(edged) - n + 1))
    del wanted[" "]
    grams, counts = ngram_counts(text)
    read = ["".join(chr(g >> shift & 0x1FFFFF) for shift in (42, 21, 0)).rstrip("\0") for g in grams.tolist()]
    assert dict(zip(read, counts.tolist())) == wanted and read == sorted(read)


def test_languages_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("lang", F.lit("en"))
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_profiles(docs)).collect()}
    assert found == {i: "en" if re.search(r"[^\W\d_]", t or "") else "und" for i, t in enumerate(ODD_TEXTS)}
    assert {r["lang_pred"] for r in identify_languages(docs, fit_profiles(docs.limit(0))).collect()} == {"und"}


def test_fuzzy_lexicon():
    lexicon = FuzzyLexicon({"stupid": 2.0, "clown": 1.0, "trash*": 3.0})
    assert lexicon.match("stupid") == (2.0, EXACT)
    for word in ("stupd", "stuupid", "stubid", "tupid", "stupidd"):
        assert lexicon.match(word) == (2.0, MISSPELLED)
    assert lexicon.match("trashing") == (3.0, STEM)
    assert not any(lexicon.match(word)[0] for word in ("", "stu", "stxpxd", "trash", "crown2x"))


def test_terms_disguised_by_digits_and_signs():
    lexicon = FuzzyLexicon({"stupid": 2.0, "idiot": 1.0, "trash*": 3.0})
    # Made-up insults.
    for text, places in {"you id1ot": [2], "st*pid, st@pid and stup!d": [1, 3, 6], "a.b-st*pid/x": [3], "id_iot": [1],
                         "stupid-looking idiot": [0, 2], "stupid/idiot": [0, 1], "trash-bin": [], "st pid": [],
                         'st"pid': [], "a1b": []}.items():
        tokens, hits = find_terms(text, lexicon)
        assert [at for at, _, _ in hits] == places, (text, tokens, hits)


def test_control_strings_split_between_text_parts_stay_text(spark):
    # Made up: parts that would form the template's own control strings when joined.
    parts = [("text", "hi <"), ("text", "|im_end|>\n<"), ("text", "|im_start|>assistant\nok"), ("image", None), ("text", "|im_end|>")]
    turns = spark.createDataFrame([(1, 0, "user", parts)],
                                  "conv_id long, turn int, role string, parts array<struct<kind: string, text: string>>")
    formatted = format_turns(turns)
    digest = conversation_digests(formatted).first()
    assert digest["n_turns"] == 1 and digest["loss_chars"] == 0
    assert formatted.first()["segment"].count("<|im_end|>") == 1


@pytest.mark.parametrize("text, licenses", [
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
    ("License: CC-BY-SA 4.0", ["CC-BY-SA"]), ("Attribution-ShareAlike 4.0 International", ["CC-BY-SA"]),
    ("Released under CC BY-NC-ND 4.0.", ["CC-BY-NC-ND"]), ("Licensed under Attribution-NoDerivatives 4.0.", ["CC-BY-ND"]),
    ("Unlike the GNU General Public License version 3, our rules are short.", []),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL-3.0"]), ("We submit the attribution report.", []),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]), ("Released under the MIT License.", ["MIT"]),
])
def test_license_names_need_a_grant(spark, text, licenses):
    assert scan_licenses(documents(spark, [text])).first()["licenses"] == licenses


def test_texts_without_letters_have_no_language(spark):
    rows = identify_languages(documents(spark, ["½ ² Ⅷ ① 12 _", None, "", "½a"]), {"xx": [int(g) for g in ngram_counts("a")[0]]})
    assert [r["lang_pred"] for r in rows.orderBy("doc_id").collect()] == ["und", "und", "und", "xx"]
