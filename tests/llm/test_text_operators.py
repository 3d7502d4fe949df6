"""Text-collection operators against brute-force versions over small rows, odd ones included (all texts are made up)."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import fingerprints, licences, mixing, packing, pseudonyms, simhash, substrings, tokens, topk, toxicity
from tillroll.llm.ranges import numbered_blocks

SCHEMA = "doc_id long, text string, source string, extra string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["Haus", "tree", "naïve", "12", "don't", "x\n", "end.", "<|endoftext|>", "中文", "RIVER,"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 400]))) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " more", None, "", " ", "a" * 30_000, " ".join(texts[:20])]
    rows = [(i, t, rng.choice(["a", "a", "b", None]), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def rows_of(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_token_counts_and_ids_equal_the_library(docs):
    byte, word = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("word_bpe_49k.json")
    got = docs.select("text", tokens.token_count(F.col("text"), byte).alias("n"), tokens.token_ids(F.col("text"), word, 1).alias("ids"))
    a, b = Tokenizer.from_file(byte), Tokenizer.from_file(word)
    for r in got.collect():
        assert r["n"] == len(a.encode(r["text"] or "", add_special_tokens=False))
        assert np.frombuffer(r["ids"], "<u4").tolist() == [*b.encode(r["text"] or "", add_special_tokens=False).ids, 1]


def test_packing_loses_no_token_and_wastes_little(spark, docs):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(docs, path, end_id=1, window=2048).toPandas()
    whole = docs.select("doc_id", tokens.token_ids(F.col("text"), path, 1).alias("ids")).toPandas().set_index("doc_id")["ids"]
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == bytes(whole[doc_id])
    assert set(pieces["doc_id"]) == set(whole.index)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 2048
    assert packing.pack(docs.limit(0), path, end_id=1).count() == 0


def test_recipes_never_overdraw_a_length():
    recipes = packing.window_recipes()
    histogram = np.random.default_rng(1).poisson(500, packing.BINS + 1).astype(float)
    histogram[0] = 0
    repeats = packing.solve_repeats(histogram, recipes)
    used = np.zeros_like(histogram)
    for recipe, n in zip(recipes, repeats):
        assert sum(recipe) == packing.BINS
        for part in recipe:
            used[part] += n
    assert (used <= histogram).all() and used.sum() > 0.8 * histogram.sum()


def test_near_copies_equal_all_pairs(docs):
    got = rows_of(simhash.near_duplicate_groups(docs))
    prints = {i: simhash.fingerprint_of(r["text"]) for i, r in rows_of(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if bin((prints[i] ^ prints[j]) % 2**64).count("1") <= 2)
    assert {i: r["component_id"] for i, r in got.items()} == group
    kept = simhash.keep_one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("alike", [substrings.ALIKE, 2])
def test_repeated_passages_equal_a_search_for_every_string(docs, alike):
    texts = {i: (r["text"] or "").encode() for i, r in rows_of(docs).items()}
    got = {r["doc"]: r for r in substrings.without_repeats(docs.withColumnRenamed("doc_id", "doc"), alike).collect()}
    seen, size = set(), substrings.LENGTH
    for i in sorted(texts):
        data, gone = texts[i], np.zeros(len(texts[i]), bool)
        for at in range(len(data) - size + 1):
            if data[at : at + size] in seen:
                gone[at : at + size] = True
            seen.add(data[at : at + size])
        assert bytes(got[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (gone.sum(), (np.diff(np.r_[0, gone.astype(int)]) == 1).sum())


def test_rows_that_share_an_id_are_separate_documents(spark, tmp_path):
    rng = random.Random(5)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(2, a), (2, a), (None, b + b), (None, c + "x" + a[:50] + c[:20]), (1, "short"), (3, c)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = substrings.documents_without_repeats(spark, str(tmp_path)).collect()
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in got)
    assert found == [(0, 371, 0), (0, 600, 300), (1, 5, 0), (2, 300, 0), (2, 300, 300), (3, 300, 300)]


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for letters in (1, 2, 4, 200):
        text = rng.integers(0, letters, 500).astype(np.uint8)
        order = substrings.suffix_array(text)
        suffixes = [text[i : i + substrings.LENGTH].tobytes() for i in order]
        assert sorted(order) == list(range(500)) and suffixes == sorted(suffixes)


def test_mix_meets_its_targets(docs):
    pieces, measured = mixing.mix_sources(docs)
    taken = {r["row"]: r["n"] for r in pieces.groupBy("row").agg(F.sum("words").alias("n")).collect()}
    by_source = {}
    for r in measured.collect():
        assert taken.get(r["row"], 0) <= 3 * r["size"]
        total = by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])
        total[0] += taken.get(r["row"], 0)
    assert all(abs(n - target) <= 1 and target <= 3 * size for n, target, size in by_source.values())
    assert abs(sum(x[1] for x in by_source.values()) - sum(x[2] for x in by_source.values())) < 1
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_keeps_very_small_sources(spark):
    rows = [(i, "word " * 5000, "large", "") for i in range(40)] + [(100 + i, "word " * 30, f"small {i}", "") for i in range(30)]
    pieces, measured = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))
    taken = measured.join(pieces.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left").where("source != 'large'").collect()
    assert len(taken) == 30 and all(r["taken"] == round(r["target"]) == 90 for r in taken)
    assert pieces.select("slot", "row").distinct().groupBy("slot").count().where("count > 2").count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the card number is a published test number.
    text = "card 4111111111111111, 4111 1111 1111 1111 on 29.02.2024, 10.0.0.255, ann.b@mail.example.com; +1 (017) 555-7713"
    wrong = "4111111111111112 on 2023-02-30 from 1.2.3.999, order 12345"
    rows = spark.createDataFrame([(1, text), (2, "again 4111111111111111"), (3, wrong), (4, None), (5, "")], "doc_id long, text string")
    got = rows_of(pseudonyms.with_pseudonyms(rows, "a key", count="replaced"))
    new = got[1]["text"]
    assert got[1]["replaced"] == 6 and len(new.split()) == len(text.split())
    card = new.split()[1].strip(",")
    assert card != "4111111111111111" and card in got[2]["text"] and card in new.replace(" ", "")[20:]
    assert all(value not in new for value in ("29.02.2024", "10.0.0.255", "ann.b@", "555-7713"))
    assert got[3]["text"] == wrong and got[4]["text"] is None and got[5]["text"] == ""


def test_pseudonyms_find_addresses_before_a_full_stop_and_phones_of_all_countries(spark):
    # Made-up addresses and numbers.
    found = [
        "jane@example.com", "jane@mail.example.co.uk", "+14155550123", "+1 415 555 0123", "+44 20 7946 0958", "+44 (0)20 7946 0958",
        "+33 1 23 45 67 89", "+4930123456", "(11) 91234-5678", "(030) 1234567", "020 7946 0958", "01 23 45 67 89", "4155550123", "415-555-0123",
    ]
    kept = ["0.4155550123", "1700000000", "(1999) 2000-2001", "(12) 2000-2001", "001 002 003", "jane@example", "a@b.1", "id=4155550123"]
    rows = [(i, f"write to {v}. Next 7 lines") for i, v in enumerate(found + kept)]
    got = rows_of(pseudonyms.with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string"), "a key", count="replaced"))
    for i, text in rows:
        new = got[i]["text"]
        assert (got[i]["replaced"], new != text) == ((1, True) if i < len(found) else (0, False)), text
        assert new.endswith(". Next 7 lines") and len(new) == len(text)
    long = spark.createDataFrame([(1, "a@" + "b." * 50_000)], "doc_id long, text string")
    assert rows_of(pseudonyms.with_pseudonyms(long, "a key"))[1]["text"] == "a@" + "b." * 50_000


def test_pseudonyms_are_a_permutation(spark):
    pair = pseudonyms.permute_pair(F.floor(F.col("id") / 7), F.col("id") % 7, 11, 7, "k", "test")
    assert spark.range(77).select(pair.alias("p")).distinct().count() == 77
    code = pseudonyms.permute_characters(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "test")
    assert spark.range(1000).select(code.alias("c")).distinct().count() == 1000


def test_fingerprints_are_sums(spark):
    rows = [(1, "One. Two.\nThree."), (2, " Two.\nThree.One."), (3, "One."), (4, " Two.\nThree."), (5, None)]
    got = rows_of(fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id"))
    pair = spark.createDataFrame([(got[3]["fingerprint"], got[4]["fingerprint"], got[1]["fingerprint"])], "a array<long>, b array<long>, whole array<long>")
    r = pair.select(fingerprints.inserted("a", "b") == F.col("whole"), fingerprints.deleted("whole", "b") == F.col("a"), fingerprints.likeness(F.col("whole"), F.col("whole"))).first()
    assert tuple(r) == (True, True, 1.0)


def test_edited_texts_take_the_start_of_the_next_document(spark, docs, tmp_path):
    docs.unionByName(docs.where("doc_id % 3 = 0")).write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprints.fingerprinted_documents(spark, str(tmp_path)).collect()
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    prints = {}
    for r in got:
        text, following = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % len(texts)]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert (r["near_next"] == 1) >= (text == following) and 0 <= r["near_edited"] <= 1


def test_licences(spark):
    mit = "Permission is hereby granted"  # only the start of a known sentence
    rows = [(1, "Text.\nReleased under the MIT License."), (2, "x\nLicensed under CC BY-NC 4.0.\ny"), (3, mit), (4, None), (5, "")]
    got = rows_of(licences.with_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["licences"] for i, r in got.items()} == {1: ["MIT"], 2: ["CC-BY-NC-4.0"]}


GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
NOTICES = [
    ("GPL-3.0-or-later", GPL.format(":", ",", 3)),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)),
    ("GPL-3.0-only", "This work is licensed under the\nGNU General Public License, version 3."),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0\nInternational License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License as published by\nthe Free Software Foundation; either version 2.1 of the License, or\n(at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software to the public domain worldwide."),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def test_every_licence_is_found_plain_and_in_comments(spark):
    assert {name for name, _ in NOTICES} == {name for name, _ in licences.RULES}
    rows, expected = [], {}
    for name, notice in NOTICES:
        for mark, before, after in (("", "", ""), ("# ", "", "\nimport os"), (" * ", "/*\n", "\n */\nint x;"), ("// ", "", "\n\nint x;")):
            expected[len(rows)] = [name]
            rows.append((len(rows), before + "\n".join((mark + line).rstrip() for line in notice.split("\n")) + after))
    rows += [(1000, "It is not\nlicensed under the MIT License."), (1001, "Not released under the MIT License.")]
    got = rows_of(licences.with_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["licences"] for i, r in got.items()} == expected


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-900, 900, (700, 24)) * rng.integers(1, 5, (700, 1))
    x[5] = x[6]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    got = topk.top_inner_products(rows, rows.where("vec_id % 50 = 0"), k=4).orderBy("query_id", "rank").collect()
    for q in range(0, 700, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(700) if i != q)[:4]
        assert [(-r["score"], r["vec_id"]) for r in got if r["query_id"] == q] == best


def test_blocks_do_not_depend_on_partitions(spark):
    """Many small partitions share blocks, so the pairs of blocks to compare grow with the rows alone."""
    rows = spark.range(topk.BLOCK + 10).repartition(50).checkpoint()
    numbered, blocks = numbered_blocks(rows, "block", topk.BLOCK)
    assert blocks == 2
    assert sorted(r["count"] for r in numbered.groupBy("block").count().collect()) == [10, topk.BLOCK]


def test_toxicity_on_held_out_labels(spark, data_root):
    """About 1,700 labels to learn from; recall rises with their number, few clean texts are rejected at any."""
    tables = f"{data_root}/sf0.1"
    scored = toxicity.toxic_documents(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    right, found, toxic = scored.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert right / found > 0.9 and right / toxic > 0.6


@pytest.mark.parametrize("sent", [toxicity.SENT_GRAMS, 0])
def test_toxicity_keeps_rare_expressions_beside_common_ones(spark, monkeypatch, sent):
    """The common words hold strings whose hashes agree in their low 22 bits with those of the rare insult's n-grams."""
    monkeypatch.setattr(toxicity, "SENT_GRAMS", sent)
    # Made-up words and texts.
    common = "aubema absibp ieourr ibtibk onrabo otimuk ukkems umsark damkar dtrbuk mbbdpk pubrad pnkkbr ptiaei reoepu"
    rows = [(i, f"{common} {common} {i}", 0) for i in range(300)] + [(i, f"zorgling {i}", 1) for i in range(300, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "A Zorgling"), (2, "A Zorgling"), (3, common), (4, None), (5, "")], "doc_id long, text string")
    got = toxicity.with_toxicity(asked, model)
    assert got.columns == ["doc_id", "text", "toxicity"]
    score = {i: r["toxicity"] for i, r in rows_of(got).items()}
    assert len(score) == 5 and score[1] == score[2] > 0.7 and max(score[3], score[4], score[5]) < 0.3


def test_whole_documents_keep_every_source_near_its_target(spark):
    # Made-up sources: one long document beside many short ones, one of a single word, one without words.
    rng = random.Random(8)
    rows = [(0, "long " * 3_000, "a", 0)] + [(i, "word " * rng.randint(1, 60), "b", 0) for i in range(1, 60)]
    rows += [(i, "word " * rng.randint(1, 60), "c", 0) for i in range(60, 120)] + [(200, "one", "d", 0), (201, " ", "e", 0), (202, None, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, text_hash int").repartition(4)
    mixed = mixing.mix_documents(frame)
    assert mixed.columns == frame.columns
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    _, measured = mixing.mix_sources(frame)
    target = {r["source"]: r["target"] for r in measured.select("source", "target").distinct().collect()}
    assert set(words) == {"a", "b", "c", "d"} and words["a"] == 3_000
    assert all(abs(words[s] - target[s]) <= 60 for s in "bc") and 1 <= words["d"] <= 3


def test_corpus_pipeline_keeps_what_it_should(spark, data_root):
    import corpus_pipeline

    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    with_words = {r["source"] for r in docs.where(mixing.word_count(F.col("text")) > 0).select("source").distinct().collect()}
    assert {r["source"] for r in docs.where(F.col("doc_id").isin(list(kept))).select("source").distinct().collect()} == with_words
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert full.where("n > 2048").isEmpty()
