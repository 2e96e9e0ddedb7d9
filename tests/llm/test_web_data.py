"""Corpus operators on what crawls hold: endless white space, foreign archives, rare languages, clashing columns."""

import gzip
import hashlib
import os
import tempfile

from tokenizers import Tokenizer

from payrisk.llm import jaccard, language, packing, tokens, warc
from tests.llm.test_corpus_operators import prose


def test_long_white_space_has_the_same_tokens():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    encoding = tokens.byte_bpe(tokens.tokenizer_file(tokens.RANK_FILE))
    for gap in (" " * 1_500, "\n" * 1_200 + "\t", "　 " * 800, "\x1c" * 1_100, " " * 999):
        for text in (f"one{gap}two", gap, f"{gap}.", f"a {gap}<|endoftext|>{gap}b", f"x{gap}"):
            assert tokens.encode(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_million_spaces_are_packed(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "c")], "doc_id long, text string")
    pieces = packing.pack_documents(docs).collect()
    lengths = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert sum(r["length"] for r in pieces) == sum(lengths.values()) and lengths[2] == 2 and lengths[1] > 3


def test_archives_of_other_writers_are_read(spark):
    # A made-up archive in the order that crawlers write: a description, a request, its response, an odd revisit.
    body = b"<html>" + b"x" * 3_000 + b"\r\n\r\n</html>"
    records = [("WARC-Type: warcinfo\r\nContent-Type: application/warc-fields", b"software: test\r\nformat: WARC"),
               ("warc-type: request\r\ncontent-type: application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
               ("WARC-Type: response\r\nWARC-Target-URI: http://a.example/?q=a: b\r\nContent-Type: application/http", b"HTTP/1.1 200 OK\r\n\r\n" + body),
               ("WARC-Type: revisit\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:" + hashlib.sha1(body).hexdigest().upper(), b"HTTP/1.1 200 OK\r\n\r\n"),
               ("WARC-Type: metadata\r\nContent-Type: application/http", b"no blank line"),
               ("WARC-Type: resource", b"")]
    folder = tempfile.mkdtemp(prefix="foreign-")
    with open(os.path.join(folder, "a.warc.gz"), "wb") as out:
        for i, (head, block) in enumerate(records):
            out.write(gzip.compress(f"WARC/1.0\r\n{head}\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"))
    archives = spark.createDataFrame([(os.path.join(folder, "a.warc.gz"),)], "archive string")
    found = warc.read_archives(archives, f"file://{folder}").where("last").collect()
    payloads = [records[0][1], b"", body, None, records[4][1], b""]
    assert [(r["record_id"], r["record_type"]) for r in found] == [
        (f"urn:{i}", t) for i, t in enumerate(["warcinfo", "request", "response", "revisit", "metadata", "resource"])]
    assert [r["payload_bytes"] for r in found] == [None if p is None else len(p) for p in payloads]
    assert all(r["payload_digest"] == hashlib.sha1(body if p is None else p).hexdigest() for r, p in zip(found, payloads))


def test_a_rare_language_leaves_the_others_filtered(spark):
    # The learned languages are made up for the test.
    vowels = ["aeiou", "äöüéè", "ouaei", "ąęóíú"]
    known = [(i + 1000 * k, prose(i, 60).translate(str.maketrans("aeiou", v)), str(k)) for k, v in enumerate(vowels)
             for i in range(400 if k < 3 else 60)]
    table = spark.createDataFrame(known, "doc_id long, text string, lang string")
    speech = language.fit_language(table.where("doc_id % 3 > 0"))
    strange = [(9001, "Сегодня хорошая погода, и мы идём гулять в парк."), (9002, "今日は天気がいいので公園へ散歩に行きます。")]
    mixed = table.where("doc_id % 3 = 0").select("doc_id", "text").union(spark.createDataFrame(strange, "doc_id long, text string"))
    kept = {r["doc_id"] for r in language.drop_undetermined(mixed, speech).collect()}
    assert kept == {i for i, *_ in known if i % 3 == 0}
    assert {r["language"]["lang"] for r in language.identify_language(mixed, speech).collect()} == {"0", "1", "2", "3"}


def test_columns_named_like_working_ones_stay(spark):
    rows = [(i, prose(i // 2, 40), i, "x") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_rows int, kept_id string")
    assert sorted(tuple(r) for r in jaccard.drop_similar(docs).collect()) == rows[::2]
