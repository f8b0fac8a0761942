"""Corpus operators against brute force on small made-up documents."""

import collections
import hashlib
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import exact_dedup, licenses, line_dedup, near_dedup, packing, personal_data, quality_rules
from fleetlens.llm import rated_quality, segmentation, sharding
from fleetlens.llm.graph import components

WORDS = [f"w{i}" for i in range(400)]
PROSE = " ".join(WORDS)

# Made up for the tests: nulls, blanks, repeated rows, copies that differ in spacing, and a very long text.
ODD = [
    (1, "a  b\tc", "x"),
    (2, "a b c", "x"),
    (3, None, "x"),
    (4, "", None),
    (5, " \n ", "y"),
    (None, "a b c", "y"),
    (7, PROSE, "x"),
    (7, PROSE, "x"),
    (8, PROSE.upper(), "y"),
    (9, PROSE.replace("w200 ", ""), "x"),
    (10, "one two " * 20000, "x"),
    (11, "Écrit à <|endoftext|> don't 日本 x́ 12.5%", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, "own") for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


def squeezed(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies(docs, digest):
    groups = collections.defaultdict(list)
    for i, text, _ in ODD:
        groups[squeezed(text)].append(i)
    want = collections.Counter()
    for i, text, _ in ODD:
        ids = groups[squeezed(text)]
        first = min(x for x in ids if x is not None)
        want[i, first, len(ids), i == first] += 1
    rows = exact_dedup.label_copies(docs, digest=digest).select("id", "keep_id", "group_size", "kept").collect()
    assert collections.Counter(map(tuple, rows)) == want
    kept = exact_dedup.drop_copies(docs, digest=digest)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(x for x in g if x is not None) for g in groups.values()})


def test_quality_counts(docs):
    def brute(text):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        grams = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(grams)
        lines = [line for line in text.split("\n") if squeezed(line).strip(" ")]
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality_rules.measure(docs).select("row.text", *names).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert tuple(row[1:]) == brute(row.text)
    assert {r.doc_id for r in quality_rules.drop_poor_documents(docs).collect()} == {7, 8, 9}


def test_host_with_failing_documents_is_condemned(spark):
    rows = [(f"h{h}", h == 3 or d == 0, False) for h in range(4) for d in range(40)] + [("small", True, False)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "site string, failed boolean, base_failed boolean"), "site")
    kept = {r.site: r.kept for r in judged.select("site", "kept").distinct().collect()}
    assert kept["h3"] is False and kept["h0"] and kept["h1"]


def test_hosts_decide_on_documents_that_fail_a_rule(spark):
    failures = {"tables": 1, "mixed": 12, "spam": 39, "other": 14}
    rows = [(h, d, d < n, False) for h, n in failures.items() for d in range(40)] + [(None, 0, True, False), (None, 1, False, False)]
    measured = spark.createDataFrame(rows, "site string, d int, failed boolean, base_failed boolean")
    kept = collections.Counter(r.site for r in quality_rules.judge(measured, "site").filter("kept").collect())
    assert kept == {"tables": 40, "mixed": 28, "other": 26, None: 1}


def test_near_copies(docs):
    found = {(r.id, r.component_id, r.n_shingles) for r in near_dedup.near_copies(docs).collect()}
    assert {(7, 7, 398), (8, 7, 398), (9, 7, 397), (10, 10, 2), (3, 3, 0), (5, 5, 0), (1, 1, 1), (None, 1, 1)} <= found
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 7, 10, 11]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs.filter("doc_id <> 7")).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    texts = {i: text for i, text, _ in ODD if i not in (7, None)}
    assert pieces == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_fullest_combination():
    assert sorted(packing.fullest({5: 2, 7: 1, 3: 1}, 13)) == [3, 5, 5]
    assert packing.fullest({9: 1}, 8) == []


def test_personal_data(spark):
    # Made-up personal data for the test.
    text = "Mail to jo.x@mail.example.com or +1 (555) 010-4477, from 10.0.0.1 or 10.0.0.999. Card 4111 1111 1111 1111, api_key = \"9f8e7d6c5b4a39281706f5e4\"."
    table = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    spans = {k: [text[a:b] for a, b in v] for k, v in personal_data.base_spans(text).items()}
    assert spans == {
        "email": ["jo.x@mail.example.com"], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-4477"],
    }
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(table).collect()}
    assert clean[2] == "" and clean[3] == "nothing here"
    assert clean[1].startswith("Mail to [email] or [phone], from [ip] or 10.0.0.999. Card [card]") and "[secret]" in clean[1]


def test_base_spans_equal_the_plain_patterns():
    def plain(text):
        found = {
            "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
            "ip": [
                m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(p) <= 255 for p in m[0].split("."))
            ],
            "card": [], "phone": [],
        }
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
                found["card"].append(m.span())
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found["phone"].append(m.span())
        return found

    draw = np.random.default_rng(1)
    for alphabet, length in [("a.@-", 14), ("12.", 16), ("0145 -", 40), ("+12 (.)-", 20), ("aé@.+1 -_", 30)]:
        for _ in range(3000):
            text = "".join(draw.choice(list(alphabet), length))
            assert personal_data.base_spans(text) == plain(text), text


def test_long_contact_list_is_scanned_in_time(spark):
    # Made-up contacts for the test.
    line = "call (555) 010-{0:04d} or jo{0}@example.com, card 4111 1111 1111 1111, @{0} password=Zx{0}qWv9\n"
    text = "".join(line.format(i) for i in range(10_000))
    table = spark.createDataFrame([(text,), ("a@" * 300_000,), ("0" * 9000 + ".1.1.1",)], "text string")
    start = time.monotonic()
    clean = [r.text for r in personal_data.redact_documents(table).collect()]
    assert time.monotonic() - start < 60
    assert clean[0].count("[email]") == clean[0].count("[card]") == 10_000 and clean[2] == "[ip]"


def test_personal_data_in_other_words_than_the_examples(spark):
    # Made-up personal data for the test, in sentences that no training template holds.
    personal = [
        ("You can reach me at (212) 555-0147 after lunch", "(212) 555-0147"),
        ("the database password = Tr0ub4dor9x works again", "Tr0ub4dor9x"),
        ("export API_TOKEN: 7f3c9a1e5b8d2046aa17c3e9", "7f3c9a1e5b8d2046aa17c3e9"),
        ("Please wire it to DE89 3704 0044 0532 0130 00 today", "DE89 3704 0044 0532 0130 00"),
    ]
    harmless = ["The festival ran from 2019-05-04 to 2019-05-11.", "See chapter 12.4.2010 and page 1234567.", "We sold 12 000 000 copies."]
    table = spark.createDataFrame([(t,) for t in [*(t for t, _ in personal), *harmless]], "text string")
    clean = [r.text for r in personal_data.redact_documents(table).collect()]
    assert all(value not in text for (_, value), text in zip(personal, clean))
    assert clean[len(personal) :] == harmless


def test_secrets_without_digits(spark):
    # Made-up secrets for the test.
    secrets = ["password: correct-horse-battery", "pwd=QwmZrTxuLpo", "api_key = \"kdUwqPzmXcnRbtYeoLsa"]
    table = spark.createDataFrame([(s,) for s in [*secrets, "The key: understanding"]], "text string")
    clean = [r.text for r in personal_data.redact_documents(table).collect()]
    assert clean == ["password: [secret]", "pwd=[secret]", "api_key = \"[secret]", "The key: understanding"]


def test_long_secrets(spark):
    # Made-up tokens for the test.
    token = "".join(np.random.default_rng(5).choice(list("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"), 3000))
    table = spark.createDataFrame([(f"token: {token[:600]} end",), (f"see {token} there",)], "text string")
    assert [r.text for r in personal_data.redact_documents(table).collect()] == ["token: [secret] end", "see [secret] there"]


def test_licenses(docs, spark):
    table = spark.createDataFrame(
        [("Licensed under the Apache License, Version 2.0.\nText. All rights reserved.",), ("licensed taxi",), (None,)], "text string"
    )
    assert [r.licenses for r in licenses.find_licenses(table).collect()] == [["Apache-2.0", "All rights reserved"], [], []]


def test_licenses_beside_unfinished_lines(spark):
    texts = [
        "name | size\nReleased under the MIT License.\nmore",
        "# Tool\n# Licensed under the Apache License,\n# Version 2.0\nimport x",
        "A heading\nAll rights reserved\nLicensed under CC BY 4.0\nand so on",
        "not all rights reserved",
    ]
    found = licenses.find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.licenses for r in found] == [["MIT"], ["Apache-2.0"], ["CC-BY-4.0", "All rights reserved"], []]


# The licences' own wording; one entry per rule, in the order of the rules.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
MIT_CONDITION = """
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");\n'
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_BINARY = """
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_FREE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
GPL_WARRANTY = """#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
WORDINGS = [
    MIT_GRANT + MIT_CONDITION,
    MIT_GRANT,
    "Released under the MIT License.",
    "Licensed under the MIT license.",
    APACHE + "you may not use this file except in compliance with the License.",
    APACHE,
    "Licensed under the Apache License, Version 2.0.",
    BSD_2 + BSD_BINARY + BSD_3,
    BSD_2 + BSD_BINARY,
    GPL_FREE + GPL_WARRANTY,
    GPL_FREE,
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "Licensed under CC BY-SA 4.0.",
    "Licensed under CC BY 4.0.",
    "Copyright (c) 2020 Example. All rights reserved.",
    "The MIT License",
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at the address below. */
""",
    "This is free and unencumbered software released into the public domain.",
    *(
        f"""This {subject} is free software; you can redistribute it and/or
modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation; either version {version}
of the License, or (at your option) any later version.
"""
        for name, version in [("General", "2"), ("Lesser General", "2.1"), ("Lesser General", "3"), ("Affero General", "3")]
        for subject in ("program", "library")
    ),
]


def test_every_license_rule_fits_its_original_wording(spark):
    table = spark.createDataFrame(list(enumerate(WORDINGS)), "rule int, text string")
    found = {r.row.rule: r for r in licenses.find_licenses(table).collect()}
    for i, (name, _, order) in enumerate(licenses.RULES):
        assert (found[i].licenses, found[i].sentences) == ([name], order)


def test_notices_name_their_license(spark):
    notices = {
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later\nimport os": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "This project is licensed under the MIT License.": ["MIT"],
        "All source code is released under the terms of the\nBSD 3-Clause license.": ["BSD-3-Clause"],
        "Mozilla Public License Version 2.0": ["MPL-2.0"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n": ["GPL-2.0-only"],
        "CC0 1.0 Universal": ["CC0-1.0"],
        "ISC License": ["ISC"],
        "She studied at MIT.\nMIT\nThe permission was licensed.": [],
        "A driving license under the seat": [],
    }
    found = licenses.find_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r.row.text: r.licenses for r in found} == notices


def test_every_license_is_known_by_its_identifier(spark):
    table = spark.createDataFrame([(n, f"SPDX-License-Identifier: {n}") for n in licenses.NAMES], "name string, text string")
    assert all(r.licenses == [r.row.name] for r in licenses.find_licenses(table).collect())


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(4000).select("id", F.pmod(F.col("id"), F.lit(3)).alias("h"), (F.col("id") % 97 + 16).alias("size"))
    rows = rows.withColumn("h", F.when(F.col("h") == 0, 5).otherwise(F.xxhash64("id")))
    found = sharding.shard_rows(rows, "id", "h", "size", shards=8).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(found) == 4000 and len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(rows.limit(0), "id", "h", "size").count() == 0


def test_repeated_passages(spark):
    rows = [(1, "a\nb\nc\nd\nx"), (2, "n\na\nb\n\nc\nd\nm"), (3, None), (4, "a\nb")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.row.doc_id: r.clean for r in line_dedup.drop_repeated_lines(table).collect()}
    assert clean == {1: rows[0][1], 2: "n\n\nm", 3: "", 4: "a\nb"}


def test_long_passages_within_few_lines(spark):
    passage, short = " ".join(WORDS[:62]), " ".join(WORDS[100:110])
    rows = [
        (1, f"one\n{passage}"),
        (2, f"{passage}\ntwo"),
        (3, f"{short}\nthree"),
        (4, f"{short}\nfour"),
        (5, f"before {' '.join(WORDS[5:56])} after"),
        (6, passage),
    ]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    clean = {r.row.doc_id: r.clean for r in found}
    assert clean[5].startswith("before ") and clean[5].endswith(" after") and len(clean.pop(5).split()) <= 23
    assert clean == {1: rows[0][1], 2: "two", 3: rows[2][1], 4: rows[3][1], 6: ""}


def test_grades_on_held_out_documents():
    # Made-up ratings: one word marks toxic texts, shouting marks poor ones.
    draw = np.random.default_rng(3)
    texts, grades = [], []
    for i in range(600):
        words = draw.choice(WORDS, 40).tolist()
        grades.append(i % 3)
        text = " ".join([*words, "vile"] if i % 3 == 0 else words)
        texts.append(text.upper() + "!!" if i % 3 == 1 else text)
    rows, grades = list(rated_quality.text_features(pa.array(texts))), np.array(grades)
    model = rated_quality.fit_grades(rows[:400], grades[:400], penalty=3.0)
    tails = model.tails(pa.array(texts[400:]))
    assert (tails[:, 0] >= tails[:, 1]).all()
    assert np.mean((tails[:, 1] >= 0.5) == (grades[400:] == 2)) > 0.95


def test_without_ratings_every_document_is_kept(docs):
    model = rated_quality.fit_grades([], np.empty(0, int))
    graded = rated_quality.grade_documents(docs, model).collect()
    assert len(graded) == len(ODD) and all(r.kept and r.expected_grade == 2 for r in graded)


def test_sampled_segmentations(docs):
    rows = segmentation.sample_segmentations(docs.filter("doc_id <> 7")).withColumn("back", segmentation.decoder()("ids")).collect()
    texts = {i: text or "" for i, text, _ in ODD}
    ids = collections.defaultdict(set)
    for r in rows:
        assert r.back == texts[r.id]
        assert r.ids not in ids[r.id]
        ids[r.id].add(r.ids)
    assert len(ids[11]) == 2 and len(ids[3]) == 1


def test_segmentation_job_returns_pieces_that_restore_the_text(docs, spark, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = segmentation.segmentation_job(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {i for i, _, _ in ODD}
    assert all(r.restored and len(r.ids) == 4 * r.n_pieces for r in rows)


def test_segmentation_frequencies():
    pieces, n = segmentation.Pieces(segmentation.model_bytes()), 4000
    first, chance = collections.Counter(), {}
    for _, sample, score, _, ids in segmentation.sample_texts(pieces, ["the cat"] * n, np.arange(n).astype(np.uint64), 2):
        first[tuple(ids)] += sample == 0
        chance[tuple(ids)] = np.exp(score)
    for ids, times in first.most_common(5):
        assert abs(times / n - chance[ids]) < 0.03


def test_all_segmentations_of_a_word_have_chances_that_add_up_to_one():
    pieces = segmentation.Pieces(segmentation.model_bytes())
    lattice = segmentation.Lattice(pieces, ["▁there"])

    def ways(start):
        if start == len(lattice.ids):
            return [()]
        lengths = np.flatnonzero(lattice.ids[start] != -1)
        return [(int(lattice.ids[start, n]), *rest) for n in lengths for rest in ways(start + n + 1)]

    weight = {way: np.prod([(i + 1.0) ** -segmentation.SMOOTHING for i in way]) for way in ways(0)}
    rows = list(segmentation.sample_texts(pieces, ["there"], np.array([5], np.uint64), len(weight) + 3))
    assert {tuple(ids.tolist()) for *_, ids in rows} == set(weight) and len(rows) == len(weight)
    for _, _, score, _, ids in rows:
        assert abs(np.exp(score) - weight[tuple(ids.tolist())] / sum(weight.values())) < 1e-12


def test_segmentation_draws_one_random_number_per_piece_and_few_per_word(monkeypatch):
    pieces, mix, drawn = segmentation.Pieces(segmentation.model_bytes()), segmentation.mix, []
    monkeypatch.setattr(segmentation, "mix", lambda h: drawn.append(np.size(h)) or mix(h))
    n_words, k = 5000, 2
    text = " ".join(f"word{i}" for i in range(n_words))
    rows = list(segmentation.sample_texts(pieces, [text], np.array([5], np.uint64), k))
    assert len(rows) == k
    assert sum(drawn) < sum(len(ids) for *_, ids in rows) + 4 * k * n_words + 1000


def test_segmentations_use_pieces_of_several_spaces():
    pieces = segmentation.Pieces(segmentation.model_bytes())
    text, n = "a\n        b  c   ", 300
    rows = list(segmentation.sample_texts(pieces, [text] * n, np.arange(n).astype(np.uint64), 2))
    lattice = segmentation.Lattice(pieces, ["▁" * 8 + "b"])
    assert (lattice.ids[0, :8] >= 0).all()
    assert any(i in ids for *_, ids in rows for i in lattice.ids[0, 1:8])


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.label_copies, near_dedup.near_copies, packing.pack_documents, quality_rules.drop_poor_documents,
        licenses.find_licenses, segmentation.sample_segmentations,
    ],
)
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_text_hash_is_sha256(docs):
    row = exact_dedup.label_copies(docs).filter("id = 1").first()
    assert row.digest == hashlib.sha256(b"a b c").hexdigest()
