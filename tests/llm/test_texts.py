import hashlib
import os
import random
import statistics

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.helpers import odd_documents, prose
from vitalis.llm import fingerprints, language_id, license_rules, quality_ranking, queries, rare_features
from vitalis.llm.neighbours import with_next
from vitalis.llm.pieces import PieceEncoder, default_model_path, with_pieces


@pytest.fixture(scope="module")
def encoder():
    with open(default_model_path(), "rb") as file:
        return PieceEncoder(file.read())


def test_ids_equal_the_librarys_on_random_texts(encoder):
    draw = random.Random(4)
    pieces = [p.replace("▁", " ") for p in encoder.ids]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(draw.choice("aeth   n\n\téé漢😀▁x\x00") for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    texts += [" " * n + "the" + " " * n for n in range(40)]
    assert [encoder.encode(t) for t in texts] == encoder.library.encode(texts)


def test_tokenized_documents_match_the_library(spark, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    found = {r.doc_id: r for r in queries.tokenized_documents(spark, odd).collect()}
    for row in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = library.encode(row.text or "")
        assert found[row.doc_id].n_tokens == len(ids)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_pieces_of_odd_documents(spark):
    docs = odd_documents(spark)
    rows = with_pieces(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.decoded_text == (r.text or "").replace("▁", " ") for r in rows)
    assert with_pieces(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and 150 < len(held_out) < 350
    assert statistics.mean(r.lang_pred == r.lang for r in held_out) > 0.97


def test_numbers_are_no_letters():
    for text in ("½ ②", "²", "Ⅷ 12", "3 _ !", "", None):
        assert len(language_id.ngram_counts(text)[0]) == 0
    assert len(language_id.ngram_counts("x²")[0]) > 0


def test_languages_of_odd_documents(spark):
    docs = odd_documents(spark)
    model = language_id.train(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language_id.language("text", model).alias("found")).collect()}
    assert all(found[k] == ("und", 0.0) for k in (0, 1, 2, 10))
    assert all(found[k].lang in ("en", "fr") and 0 <= found[k].score <= 1 for k in (3, 6, 7, 8))
    empty = language_id.train(docs.limit(0))
    assert docs.select(language_id.language("text", empty).alias("f")).where("f.lang <> 'und'").count() == 0


def test_languages_are_learned_from_every_row(spark):
    # Made-up languages whose texts have a character each that no other text has.
    rows = [(k, chr(0x4E00 + k), "ab"[k % 2]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", language_id.language("text", language_id.train(docs)).alias("found"))
    assert found.where("found.lang = lang").count() > 0.8 * len(rows)


def test_ngrams_of_long_texts_equal_those_of_one_part(monkeypatch):
    text = prose(2, 400)
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "PART", 97)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language_id.ngram_counts(text)))


def test_quality_of_held_out_documents(spark, sf001):
    rows = queries.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    assert statistics.mean(a > b for a in good for b in bad) > 0.97
    assert statistics.mean(r.predicted == r.quality for r in rows) > 0.93


def test_quality_of_odd_documents(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(k, int(k < 25), None) for k in range(20, 29)] + [(None, 1, 1), (21, None, 0)], "doc_id long, quality int, toxic int")
    for model in (quality_ranking.train(docs, labels), quality_ranking.train(docs, labels.limit(0)), quality_ranking.train(docs.limit(0), labels)):
        scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_ranking.quality_score("text", model).alias("s")).collect()}
        assert scores[0] == scores[1] == scores[2] == 0.0 and all(0 <= s <= 1 for s in scores.values())


def test_quality_threshold_comes_from_every_labelled_document(spark):
    # Made-up texts, good ones with longer words.
    docs = spark.range(24_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality"),
        F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), F.expr("repeat('word ', int(id % 3 * 3 + id % 7))")).alias("text"),
    ).localCheckpoint()
    model = quality_ranking.train(docs, docs.select("doc_id", "quality"))
    scores = docs.select(quality_ranking.quality_score("text", model).alias("score"))
    assert scores.where(F.col("score") < quality_ranking.THRESHOLD_SCORE).count() == 8_000


def test_preferences_recover_an_order():
    draw = np.random.default_rng(0)
    points, truth = draw.normal(size=(400, 3)), np.array([2.0, -1.0, 0.0])
    a, b = points[:200], points[200:]
    better = ((a - b) @ truth > 0)[:, None]
    weights = quality_ranking.prefer(np.where(better, a - b, b - a))
    assert np.corrcoef(points @ weights, points @ truth)[0, 1] > 0.99


def test_licenses_of_notices_and_texts(spark):
    mit = ". ".join(license_rules.LICENSE_SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-warranty")) + "."
    bsd = [license_rules.LICENSE_SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {
        "Some prose\nReleased under the MIT License.\nmore": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
        "# " + mit.replace(" of ", " of\n# "): ["MIT"],
        f"{bsd[0]}:\n\n* {bsd[1]}.\n* {bsd[2]}.\n* {bsd[3]}.": ["BSD-3-Clause"],
        f"{bsd[0]}:\n{bsd[1]}.\n{bsd[2]}.": ["BSD-2-Clause"],
        f"{bsd[2]}. {bsd[1]}.": [],
        "The MIT License is a licence.": [], "": [], None: [],
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, licenses string")
    found = {r.doc_id: r.licenses for r in license_rules.find_licenses(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())
    assert license_rules.find_licenses(odd_documents(spark)).where(F.size("licenses") > 0).count() == 0


def test_short_notices(spark):
    isc = license_rules.LICENSE_SENTENCES["isc-grant-both"]
    texts = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"], "# spdx-license-identifier: Apache-2.0": ["Apache-2.0"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": ["GPL-2.0", "MIT"],
        "SPDX-License-Identifier: GPL-3.0-or-later AND BSD-3-Clause": ["BSD-3-Clause", "GPL-3.0-or-later"],
        "SPDX-License-Identifier: Own-1.0": [],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
        "Licensed under the MIT license (see LICENSE).": ["MIT"], "Licensed under the Apache 2.0 license.": ["Apache-2.0"],
        "This program is licensed under the GPLv3.": ["GPL-3.0"], "Released under the GNU GPL version 3.": ["GPL-3.0"],
        "Licensed under LGPL v2.1": ["LGPL-2.1"], f"{isc}.": ["ISC"],
        "People argue whether code licensed under the MIT License can be sold.": [], "The GPLv3 is long.": [],
        "We were under the impression that MIT is a school.": [], "See the LICENSE file.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: sorted(r.licenses) for r in license_rules.find_licenses(docs).collect()}
    assert {t: found[k] for k, t in enumerate(texts)} == texts


def gnu_header(name, version, what="program"):
    return (f"This {what} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {name} Public License as published by\n"
            f"the Free Software Foundation, either version {version} of the License, or\n(at your option) any later version.\n\n"
            f"This {what} is distributed in the hope that it will be useful.")


def bsd_text(names):
    grant, source, binary = (license_rules.LICENSE_SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    return f"{grant}:\n\n  1. {source}.\n  2. {binary}.\n  3. {names} {license_rules.LICENSE_SENTENCES['bsd-names']}."


def test_licenses_of_file_headers(spark):
    """The holders are made up for the test."""
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\n"
              "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0")
    grant, notice, warranty = (license_rules.LICENSE_SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-warranty"))
    mit = f"{grant}:\n\n{notice}.\n\n{warranty}.".replace(" the ", " the\n")
    cc0 = ("To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain\n"
           "worldwide. This software is distributed without any warranty.")
    headers = [
        (apache, "Apache-2.0"), (mit, "MIT"),
        (gnu_header("General", "3"), "GPL-3.0-or-later"), (gnu_header("General", "2").replace(":", ";"), "GPL-2.0-or-later"),
        (gnu_header("Lesser General", "2.1", "library"), "LGPL-2.1-or-later"), (gnu_header("Lesser General", "3", "library"), "LGPL-3.0-or-later"),
        (gnu_header("Affero General", "3"), "AGPL-3.0-or-later"),
        (gnu_header("General", "2").replace("either version 2 of the License, or\n(at your option) any later version", "version 2"), "GPL-2.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        (cc0, "CC0-1.0"), ("To the extent possible under law, J. Doe has waived all copyright and related or neighboring rights to Blue Hills.", "CC0-1.0"),
        ("This work is licensed under a Creative Commons\nAttribution-NonCommercial-NoDerivs 3.0 Unported License.", "CC-BY-NC-ND-3.0"),
        (license_rules.LICENSE_SENTENCES["isc-grant"].replace(" and ", "\nand ") + ".", "ISC"),
        (bsd_text("Neither the name of Doe Inc. nor the names of its\ncontributors may"), "BSD-3-Clause"),
        (bsd_text("The name of the author may not"), "BSD-3-Clause"),
    ]
    cases = []
    for header, license_id in headers:
        for mark, between in (("# ", "\n\n"), (" * ", "\n\n"), ("// ", "\n"), ("", "\n\n")):
            lines = f"Copyright 2020 Jo Doe{between}{header}".split("\n")
            cases.append(("\n".join((mark + line).rstrip() for line in lines) + "\n\nimport os\n", license_id))
        cases.append((" ".join(f"Copyright (c) 2020 Jo Doe\n{header}".split()), license_id))
    cases += [(f"{sentence}.", None) for sentence in license_rules.LICENSE_SENTENCES.values()]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r for r in license_rules.find_licenses(docs).collect()}
    assert [(t, found[k].licenses) for k, (t, i) in enumerate(cases) if i and found[k].licenses != [i]] == []
    alone = [found[k].license_sentences for k, (_, i) in enumerate(cases) if i is None]
    assert alone == [[name] for name in license_rules.LICENSE_SENTENCES]


def plain_levels(data):
    counts = [np.bincount(data[k : k + rare_features.WINDOW], minlength=256) for k in range(len(data) - rare_features.WINDOW + 1)]
    terms = np.array([rare_features._TERMS[c].sum() for c in counts])
    return rare_features.LEVELS - terms * rare_features.LEVELS // rare_features._TERMS[-1]


def test_entropy_of_sliding_windows():
    for text in (prose(1, 60), "a" * 200, "ab" * 50 + prose(2, 5)):
        data = np.frombuffer(text.encode(), np.uint8)
        assert np.array_equal(rare_features.entropy_levels(data), plain_levels(data))


def test_fingerprints_tell_edits_from_other_texts(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, sf001).collect()}
    ids = sorted(docs, reverse=True)
    for k, after in zip(ids, ids[1:] + ids[:1]):
        half = len(docs[k]) // 2
        edited = docs[k][: len(docs[k]) - half] + docs[after][:half]
        assert found[k].n_chars == len(docs[k])
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert statistics.mean(r.near_edited for r in found.values()) > 0.4
    assert statistics.mean(r.near_next for r in found.values()) < 0.05
    prints = {}
    for k, r in found.items():
        assert prints.setdefault(docs[k], r.fingerprint) == r.fingerprint


def letters(seed: int, words: int) -> str:
    """Invented words of any letters, so that two texts share no passage."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 8))) for _ in range(words))


def test_fingerprints_of_short_texts():
    frequency = np.arange(rare_features.LEVELS + 1)
    long_text = rare_features.digest(letters(500, 20_000), frequency)
    assert len(long_text) > 20
    near_edited, near_long = [], []
    for seed in range(60):
        text, other = letters(seed, 60)[: 10 + 2 * seed], letters(100 + seed, 60)
        kept = len(text) - len(text) // 2
        own = rare_features.digest(text, frequency)
        for edited in (text[:kept] + other[: len(text) - kept], text[:kept] + other[:3]):
            near_edited.append(rare_features.overlap(own, rare_features.digest(edited, frequency)))
        near_long.append(rare_features.overlap(own, long_text))
        assert rare_features.overlap(own, own) == 1
    assert min(near_edited) > 0.1 and statistics.mean(near_edited) > 0.3
    assert statistics.mean(near_long) < 0.05


def test_features_are_the_rarest_windows_around(monkeypatch):
    frequency = np.random.default_rng(1).permutation(rare_features.LEVELS + 1)
    width, radius, margin = rare_features.WINDOW, rare_features.RADIUS, rare_features.MARGIN
    for segment in (5, 64, 1 << 18):
        monkeypatch.setattr(rare_features, "SEGMENT", segment)
        for text in ["", "é", prose(1, 3), prose(2, 40), "=" * 50 + prose(3, 5) + "ab" * 30, "漢字😀" * 9 + prose(4, 9)]:
            data = np.frombuffer(b"\0" * margin + text.encode() + b"\0" * margin, np.uint8) if text else np.zeros(0, np.uint8)
            windows = [data[k : k + width] for k in range(len(data) - width + 1)]
            hashes = [int(rare_features._hashes(w[None])[0]) for w in windows]
            ranks = [(int(frequency[level]), h >> 14) for level, h in zip(plain_levels(data) if text else [], hashes)]
            want = [h for k, h in enumerate(hashes) if ranks[k] == min(ranks[max(k - radius, 0) : k + radius + 1])]
            want = [h for k, h in enumerate(want) if k == 0 or h != want[k - 1]]
            assert rare_features.features(text, frequency).tolist() == want


def test_a_passage_is_found_in_its_text_whatever_its_length():
    frequency = np.arange(rare_features.LEVELS + 1)
    scores = {size: [] for size in range(20, 201, 4)}
    for seed in range(40):
        text = prose(seed, 120)[:400]
        whole = rare_features.digest(text, frequency)
        for size, found in scores.items():
            found.append(rare_features.overlap(rare_features.digest(text[90 : 90 + size], frequency), whole))
    means = [statistics.mean(found) for found in scores.values()]
    assert means[0] > 0.3 and means[-1] > 0.85
    assert all(-0.06 < b - a < 0.15 for a, b in zip(means, means[1:]))


def test_few_features_match_no_filter_of_a_long_text_by_chance():
    draw = np.random.default_rng(0)

    def filters(features, count):
        bits = np.zeros((count, rare_features.FILTER_BITS), bool)
        for row in bits:
            row[draw.integers(0, rare_features.FILTER_BITS, features * rare_features.FEATURE_BITS)] = True
        return np.packbits(bits, axis=1)

    for count in (10, 45):
        many = filters(rare_features.FILTER_FEATURES, count)
        assert statistics.mean(rare_features.overlap(filters(1, 1), many) for _ in range(300)) < 0.25
        assert statistics.mean(rare_features.overlap(filters(4, 1), many) for _ in range(300)) < 0.05


def test_fingerprints_of_odd_documents(spark):
    docs = odd_documents(spark)
    frequency = fingerprints.entropy_frequency(docs)
    prints = docs.select("doc_id", fingerprints.fingerprint("text", frequency).alias("f")).withColumn("same", fingerprints.likeness("f", "f"))
    rows = {r.doc_id: r for r in prints.collect()}
    assert rows[0].f == rows[1].f == "" and all(r.same == 1.0 for r in rows.values())
    near = rare_features.overlap(rare_features.from_text(rows[8].f), rare_features.from_text(rows[9].f))
    assert near > 0.95


def test_next_row_in_descending_order(spark):
    keys = random.Random(1).sample(range(10_000), 300)
    rows = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.after for r in with_next(rows, "text", "doc_id", "after").collect()}
    order = sorted(keys, reverse=True)
    assert found == {k: f"t{after}" for k, after in zip(order, order[1:] + order[:1])}
    one = spark.createDataFrame([(4, "only")], rows.schema)
    assert with_next(one, "text", "doc_id", "after").first().after == "only"
    assert with_next(rows.limit(0), "text", "doc_id", "after").count() == 0
    odd = odd_documents(spark)
    assert with_next(odd, "text", "doc_id", "after").count() == odd.count()


def test_model_folder_comes_from_the_environment():
    assert default_model_path().startswith(os.environ["TOKENIZER_DIR"])
