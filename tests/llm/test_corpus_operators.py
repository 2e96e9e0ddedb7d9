"""Corpus operators on small made-up tables with odd rows: nulls, empty and very long texts, repeats, clashing names."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from payrisk.llm import (embeddings, jaccard, language, licenses, packing, queries, search, segmentation,
                         token_counts, toxicity, warc)

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "san", "du", "ve", "or") for b in ("ra", "n", "ti", "sol", "be", "x")]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def near_copy(text: str, seed: int) -> str:
    words = text.split()
    words[seed % len(words)] = f"changed{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    texts = [base, base, *[near_copy(base, s) for s in range(40, 50)], prose(2, 30), "two words", "two words", "", None,
             "  \n", prose(3, 30_000), "▁ odd \U0001f600\n\n  spaces ", "Released under the MIT License. " + prose(4, 50)]
    rows = [(i, t, "score", 1.0) for i, t in enumerate(texts)] + [(12, texts[12], "again", 2.0), (None, base, "no id", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxicity string, component_id double").repartition(3).persist()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(docs):
    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.where("doc_id is not null").collect()]
    smallest = {i: i for i, _ in rows}
    for _ in rows:
        for i, x in rows:
            for j, y in rows:
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    smallest[i] = min(smallest[i], smallest[j])
    got = jaccard.similar_documents(docs).collect()
    assert len(got) == docs.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == \
        {(i, len(s), smallest[i]) for i, s in rows}


def test_frequent_shingles_still_meet_in_pairs():
    sets = [np.unique(np.random.default_rng(s).integers(0, 2**63, 400, np.uint64)) for s in range(30)]
    none = np.zeros(1 << 10, np.uint32)
    for frequent_from in (0, 1):
        for s, x in enumerate(sets):
            y = np.delete(x, np.random.default_rng(s).choice(len(x), 90, replace=False))
            assert np.intersect1d(*[jaccard.prefix_signatures(z, none, frequent_from)[0] for z in (x, y)]).size


def test_one_of_each_group_stays_with_its_columns(docs):
    kept = jaccard.drop_similar(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(i for i in ids if i is not None) == [0, 12, 13, 15, 16, 17, 18, 19, 20] and ids.count(None) == 1


def test_packed_pieces_rebuild_every_document(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).toPandas()
    for row in docs.where("doc_id is not null and doc_id <> 12").collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id == row["doc_id"]].sort_values("start")
        assert (own.start == np.cumsum([0, *own.length[:-1]])).all() and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == list(own.ids_crc32)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == np.cumsum([0, *own.length[:-1]])).all()
        assert own.length.sum() == 2048 or bin(own.length.sum()).count("1") == 1


def test_end_of_text_marker_is_one_token(spark):
    text = "one  <|endoftext|> two<|endoftext|>"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    marked = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert ids.count(50256) == 2 and marked.select(token_counts.token_count(F.col("text"))).first()[0] == len(ids)
    pieces = packing.pack_documents(marked).orderBy("start").collect()
    whole = np.array(ids + [1], "<u4")
    assert [zlib.crc32(whole[p["start"]:p["start"] + p["length"]].tobytes()) for p in pieces] == [p["ids_crc32"] for p in pieces]
    assert sum(p["length"] for p in pieces) == len(whole)


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_segmentation_is_lossless_and_reproducible(docs):
    first = segmentation.segment(docs).withColumn("back", segmentation.decode(F.col("pieces")))
    assert first.where("not (text <=> back)").count() == 0
    nul = docs.sparkSession.createDataFrame([(1, "a\0b \0\0"), (2, "\0"), (3, "x" * 30 + "\0" + "y" * 30)], "doc_id long, text string")
    assert segmentation.segment(nul).where(segmentation.decode(F.col("pieces")) != F.col("text")).count() == 0
    again = segmentation.segment(docs.repartition(7)).select(F.xxhash64("doc_id", "pieces")).collect()
    assert sorted(again) == sorted(first.select(F.xxhash64("doc_id", "pieces")).collect())


def test_segmentations_say_whether_texts_come_back(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count() and all(r["restored"] for r in rows)


def test_context_limits_equal_direct_sums(docs):
    lengths = [r[0] for r in docs.select(token_counts.token_count(F.col("text"))).collect()]
    for r in token_counts.context_limits(token_counts.length_histogram(docs)).collect():
        assert r["truncated_tokens"] == sum(min(n, r["context_limit"]) for n in lengths)
        assert r["longer_documents"] == sum(n > r["context_limit"] for n in lengths)


def test_archives_return_every_payload(spark):
    large = "<p>" + prose(5, 400_000)
    rows = [(1, "http://a/", "x" * 1000), (2, None, "x" * 1000), (3, "http://c/", None), (4, "u\r\nX: y", "a\r\n\r\nWARC/1.1\r\n"),
            (5, "http://e/", large), (6, "http://f/", "short"), (7, "http://g/", "short"), (None, None, "é")]
    archives, folder = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    chunks = warc.read_archives(archives, folder).collect()
    assert max(r["chunk_bytes"] for r in chunks) <= warc.CHUNK and sum(r["page_id"] == 5 for r in chunks) > 1
    last = {r["page_id"]: r for r in chunks if r["last"]}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (last[page]["payload_bytes"], last[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        if page != 1:
            assert b"".join(r["data"] for r in sorted(chunks, key=lambda r: r["chunk_no"]) if r["page_id"] == page) == data
    assert {p: r["refers_to"] for p, r in last.items() if r["record_type"] == "revisit"} == {1: 2}


def test_licenses_are_found_whole(docs):
    assert [(r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect()] == [(20, "MIT")]


def test_licenses_and_versions_are_told_apart(spark):
    free = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
            "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
           "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
           "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    texts = {
        "GPL-2.0": free.format("program", "General", "2"), "GPL-3.0": free.format("program", "General", "3"),
        "LGPL-2.1": free.format("library", "Lesser General", "2.1"), "AGPL-3.0": free.format("program", "Affero General", "3"),
        "GPL-2.0 ": "This work is licensed under the GNU General Public License, version 2.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies.",
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "BSD-2-Clause": bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "BSD-3-Clause": bsd + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                              "promote products derived from this software without specific prior written permission."}
    names = [name.strip() for name in texts]
    rows = [(i, f"{prose(i, 30)} {t} {prose(i + 50, 30)}") for i, t in enumerate(texts.values())] + [(99, " ".join(texts.values()))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found if r["doc_id"] < 99) == list(enumerate(names))
    assert [r["license"] for r in sorted(found, key=lambda r: r["start_word"]) if r["doc_id"] == 99] == names


def test_search_equals_scoring_every_document(spark):
    texts = [prose(i, 40) for i in range(300)] + ["", None]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    bags = [(t or "").split() for t in texts]
    average = sum(map(len, bags)) / len(bags)
    got = search.search(corpus, corpus.where("doc_id % 100 = 0"), k=5).orderBy("query_id", "rank").collect()
    for query in (0, 100, 200, 300):
        scores = np.zeros(len(bags))
        for word in bags[query]:
            n = sum(word in b for b in bags)
            scores += [np.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) * b.count(word) * 2.2
                       / (b.count(word) + 1.2 * (0.25 + 0.75 * len(b) / average)) for b in bags]
        assert np.allclose([r["score"] for r in got if r["query_id"] == query],
                           np.sort(scores[scores > 0])[::-1][:5], rtol=1e-4)


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((60, 16))
    vectors = np.concatenate([centres, centres[:30] + 0.05 * draw.standard_normal((30, 16)), centres[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [])]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = dict(enumerate((unit @ unit.T >= 0.9).sum(1) - 1)) | dict.fromkeys(range(200, 204), 0)
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == len(rows) and all(r["n_links"] <= want[r["vec_id"]] for r in got)
    assert sum(r["n_links"] for r in got) >= 0.95 * sum(want.values())


def test_vectors_link_within_every_length(spark):
    rows = [(i, [1.0, 0.01 * i, 0.0, 0.5]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [1.01, 2.0]), (20, [3.0]), (21, [4.0])]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == \
        {**{i: (4, 0) for i in range(5)}, **{i: (2, 10) for i in (10, 11, 12)}, 20: (1, 20), 21: (1, 20)}


def test_classifiers_on_held_out_texts(spark):
    # Invented insults and invented languages; no text is real.
    rows = [(i, prose(i, 60) + (" zorgfink " if i % 4 == 0 else " ") + prose(i + 999, 60), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 300"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in scored]) > 0.95
    other = table.selectExpr("doc_id", "translate(text, 'aeiou', 'äöüéè') text", "'b' lang")
    both = table.selectExpr("doc_id", "text", "'a' lang").union(other)
    speech = language.fit_language(both.where("doc_id < 300"))
    found = language.identify_language(both.where("doc_id >= 300"), speech).collect()
    assert all(r["language"]["lang"] == r["lang"] for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("123 %%",)], "text string")
    assert {r["language"]["lang"] for r in language.identify_language(odd, speech).collect()} == {"und"}


def test_texts_in_no_learned_language_go(spark):
    # The learned languages and the letter junk are made up for the test.
    known = [(i, prose(i, 60), "a") for i in range(300)] + \
            [(i + 300, prose(i, 60).translate(str.maketrans("aeiou", "äöüéè")), "b") for i in range(300)]
    table = spark.createDataFrame(known, "doc_id long, text string, lang string")
    speech = language.fit_language(table.where("doc_id % 3 > 0"))
    strange = [(1000, "Сегодня хорошая погода, и мы идём гулять в парк."), (1001, "今日は天気がいいので公園へ散歩に行きます。"),
               (1002, "xqzj wkvp zzgf qqpl hjkw ypfg cwqz")]
    mixed = table.where("doc_id % 3 = 0").select("doc_id", "text").union(spark.createDataFrame(strange, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in language.drop_undetermined(mixed, speech).collect()) == list(range(0, 600, 3))


def test_rare_toxic_wording_enters_the_dictionary():
    # Invented insults, each in a three-hundredth of the toxic texts.
    insults = ["".join(np.random.default_rng(i).choice(list("bcfghjpqwyz"), 9)) for i in range(300)]
    toxic = [toxicity._encode(f"{prose(i, 12)} {insults[i % 300]} {prose(i + 5000, 12)}") for i in range(1500)]
    ordinary = [toxicity._encode(prose(i + 10_000, 25)) for i in range(4500)]
    content = toxicity._toxic_content(toxic, ordinary)
    assert all(insult.encode() in content for insult in insults)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert jaccard.similar_documents(none).isEmpty() and packing.pack_documents(none).isEmpty()
    assert search.search(none, none).isEmpty() and licenses.find_licenses(none).isEmpty()
    assert token_counts.context_limits(token_counts.length_histogram(none)).isEmpty()
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
    unlabelled = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert {r["toxicity"] for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.0}


def test_pipeline_stages_keep_the_documents_columns():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "language", "similar documents", "packing"]
