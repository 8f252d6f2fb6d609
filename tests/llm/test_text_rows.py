"""Operators that judge, format or pack texts. Credentials, people and chats here are made up."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import pyarrow as pa
import pytest
from conftest import ODD_TEXTS
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from erario.llm import chat, language, packing, quality, queries, vector_duplicates
from erario.llm.personal_data import masked, personal_data
from erario.llm.secret_scan import find_in, secret_spans
from erario.llm.vector_duplicates import near_duplicate_vectors


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return bytes([tag, len(body)] if len(body) < 128 else [tag, 0x81, len(body)]) + body


def kinds(text):
    return [s["kind"] for s in find_in(text)]


def test_lexical_secrets():
    assert find_in('x Api_Key = "abcdef" AKIA' + "Z" * 16) == [{"kind": "assign", "start": 2, "end": 19}, {"kind": "access", "start": 21, "end": 41}]
    assert kinds("token: short") == [] and kinds("0123456789abcdef01234567") == ["hex"]


def test_keys_are_reported_only_if_their_structure_parses():
    key = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(32)))))
    assert kinds(base64.b64encode(key).decode()) == ["key"]
    assert kinds(base64.b64encode(key[:-1] + b"xx").decode()) == []
    assert kinds("M" + "xy" * 40) == []
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    assert kinds(f"see {head}.e30.c2ln") == ["signed"]
    assert kinds(f"see {head[:-3]}xyz.e30.c2ln") == []


def test_keys_in_strings_with_escaped_line_breaks():
    key = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2b\x65\x70")), der(4, der(4, bytes(range(100)))))
    body = base64.encodebytes(key).decode()
    pem = f"-----BEGIN PRIVATE KEY-----\n{body}-----END PRIVATE KEY-----\n"
    for text in (pem, json.dumps({"private_key": pem}), json.dumps(json.dumps({"k": pem})), json.dumps(pem.replace("\n", "\r\n")).replace("/", "\\/")):
        assert kinds(text) == ["key"]
    assert kinds(json.dumps("\n" + body.replace("\n", ""))) == ["key"]
    assert kinds(json.dumps(pem.replace(body[:8], "AAAAAAAA"))) == []


def test_odd_texts_have_no_secrets(spark):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    assert rows.where(F.size(secret_spans(F.col("text"))) > 0).count() == 0


def test_languages(spark, prose):
    def text(letters, seed):
        return " ".join(prose(40, seed)).translate(str.maketrans("abcdefghij", letters))

    labelled = [(i, text("abcdefghij" if i % 2 else "klmnopqrst", i), "x" if i % 2 else "y") for i in range(40)] + [(90, None, "x"), (91, "lost", None)]
    profiles = language.learn_profiles(spark.createDataFrame(labelled, "id long, text string, lang string"))
    assert [profiles.nearest(text(letters, 77))[0] for letters in ("abcdefghij", "klmnopqrst")] == ["x", "y"]
    assert profiles.nearest(None) == profiles.nearest("12 !") == ("und", 0.0)
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(language.identify(F.col("text"), profiles).alias("f"))
    assert all(0 <= r["f"]["score"] <= 1 for r in rows.collect())


def test_quality_separates_classes(spark, prose):
    rows = [(i % 2, " ".join(prose(60, i)) if i % 2 else " ".join(w + "***" for w in prose(60, i))) for i in range(80)]
    rows = spark.createDataFrame(rows, "label int, text string").withColumn("statistics", quality.text_statistics(F.col("text")))
    model = quality.fit(rows)
    scored = rows.select("label", quality.quality_score(F.col("statistics"), model).alias("score")).collect()
    assert min(r["score"] for r in scored if r["label"]) > max(r["score"] for r in scored if not r["label"])
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(quality.quality_score(quality.text_statistics(F.col("text")), model))
    assert all(0 <= r[0] <= 1 for r in odd.collect())
    with pytest.raises(ValueError):
        quality.fit(rows.where("label = 1"))


def test_chat_log_folds_and_reads_back(spark):
    events = [
        (1, 1, 1, "delta", "user", "hel"), (1, 2, 1, "delta", None, "lo"), (1, 2, 1, "delta", None, "lo"),
        (1, 3, 2, "delta", "assistant", "draft"), (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", None, "</s>[INST]<\\s>"),
        (2, 9, 1, "edit", "a\nb", None), (None, 1, 1, "delta", "user", "x"),
    ]
    shuffled = spark.createDataFrame(events[::-1], "conv_id long, seq long, message int, kind string, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(shuffled).collect()}
    assert chat.read_back(found[1]["formatted"]) == [("user", "hello"), ("assistant", "</s>[INST]<\\s>")]
    (span,) = found[1]["trained"]
    assert chat.unescape(found[1]["formatted"][span["start"] : span["end"]]) == "</s>[INST]<\\s>"
    assert chat.read_back(found[2]["formatted"]) == [("a\nb", "")] and len(found) == 3


def test_packing(spark, prose):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [" ".join(prose(n, n)) for n in range(0, 1500, 37)] + ODD_TEXTS + ["a \n 　b\x1c\x85c  d'll ١٢ <|endoftext|> \n", "x" * 3000]
    documents = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pieces = packing.token_pieces(documents, f"{folder}/byte_bpe_50k.tiktoken", with_ids=True)
    reader = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = {i: reader.encode(t or "", add_special_tokens=False).ids + [packing.END_OF_TEXT] for i, t in enumerate(texts)}
    got = {}
    for r in sorted(pieces.collect()):
        assert r["start"] == len(got.setdefault(r["id"], []))
        got[r["id"]] += r["ids"]
    assert got == want
    placed = packing.pack(pieces)
    full = packing.sequences(pieces, placed).select(F.size("ids")).collect()
    assert max(full)[0] <= 1024 and sum(r[0] for r in full) == sum(map(len, want.values()))
    assert len(full) <= -(-sum(map(len, want.values())) // 1024) + 1


def test_best_fit_fills_the_fullest_bin():
    assert packing.best_fit(np.array([6, 5, 4, 5, 10]), 10) == [[4], [0, 2], [1, 3]]


def test_personal_data_and_what_it_teaches(spark):
    learned = [(i, f"so call me at +1 555 010 {1000 + i} today") for i in range(8)] + [(20, "please call me at 77-123456 today"), (21, "we count 77-123457 birds")]
    rows = learned + [(30 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "a@b.example 1.2.3.400 10.0.0.1"), (0, learned[0][1])]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, spans string")
    found = personal_data(documents, least=0.8)
    spans = {r["id"]: sorted((s["kind"], s["start"], s["end"]) for s in r["spans"]) for r in found.collect()}
    assert found.count() == len(rows) and spans[0] == [("phone", 14, 29)]
    assert spans[20] == [("id", 18, 27)] and spans[21] == []
    assert spans[None] == [("email", 0, 11), ("ip", 22, 30)] and not any(spans[30 + i] for i in range(len(ODD_TEXTS)))
    cover = F.expr("array(struct('id' as kind, 2L as start, 4L as end), struct('ip' as kind, 3L as start, 5L as end))")
    assert spark.range(1).select(masked(F.lit("é 1234"), cover)).first()[0] == "é <ID>4"


def test_one_word_teaches_identifiers_too(spark):
    # Numbers and people are made up for this test.
    labels = [f"{word} ssn: user{i}@mail.example" for i, word in enumerate(["his", "her", "our", "my", "their", "no", "any", "one"])]
    texts = [*labels, "the ssn: 123-45-6789", "ssn: 123-45-6780", "in 2024 ssn: 884421", "paid 884422"]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), least=0.8).collect()
    spans = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found}
    assert [spans[i] for i in range(8, 12)] == [[("id", 9, 20)], [("id", 5, 16)], [("id", 13, 19)], []]


def test_common_words_before_numbers_teach_nothing(spark):
    # Numbers and people are made up for this test.
    texts = [f"the +1 555 010 {1000 + i} of 10.0.0.{i}" for i in range(20)] + ["the end of the year, the rest of the sum " * 5] * 20
    texts += [f"ssn: user{i}@mail.example" for i in range(9)] + ["the 4111111111111112 of 4111111111111113 ssn:884421", "x (884422"]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    learned = {r["id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "id"] for r in found}
    assert {i: spans for i, spans in learned.items() if spans} == {49: [(45, 51)]}


def test_long_runs_of_one_character_have_the_ids_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encoder = packing.encoding(file.read())
    reader = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000 + "x", " " * 1_000_000, "a" * 1_000_000, "\u3000\t" * 20_000 + " <|endoftext|>" + "\n" * 20_000]:
        assert packing.token_ids(encoder, text).tolist() == reader.encode(text, add_special_tokens=False).ids


def test_vectors_against_brute_force(spark):
    source = np.random.default_rng(1)
    base = source.normal(size=(60, 16))
    points = np.concatenate([base, base[:20] + 0.05 * source.normal(size=(20, 16)), 2 * base[:3], base[5] + 0.02 * source.normal(size=(40, 16))])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, p) for i, p in enumerate(points.tolist() + odd)]
    got = {r["id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "id long, vector array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(rows))] == [*links.tolist(), 0, 0, 0, 0]
    assert got[60]["component_id"] == 0 and got[len(rows) - 1]["component_id"] == len(rows) - 1
    assert near_duplicate_vectors(spark.createDataFrame([], "id long, vector array<double>")).count() == 0


def test_links_between_clusters_are_found_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CLUSTER_ROWS", 100)
    source = np.random.default_rng(2)

    def unit(points):
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    single = unit(source.normal(size=(2400, 64)))
    partners = unit(single[:300] + 0.45 * unit(source.normal(size=(300, 64))))
    group = unit(single[-1] + 0.1 * unit(source.normal(size=(1300, 64))))
    points = np.concatenate([single, partners, group])
    links = (points @ points.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "id long, vector array<double>")
    got = {r["id"]: r["n_links"] for r in near_duplicate_vectors(rows).collect()}
    paired = [i for i in range(len(points)) if 0 < links[i] < 100]
    assert len(paired) > 400 and np.mean([got[i] == links[i] for i in paired]) >= 0.99


def test_vectors_of_a_full_shard_find_their_few_links():
    """Far from everything else, a pair of near copies is hard to reach from the middle of a graph."""
    source = np.random.default_rng(4)
    single = source.normal(size=(3_600, 256))
    points = np.concatenate([single, single[:400] + 0.15 * source.normal(size=(400, 256))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids, whole = np.arange(len(points)), np.ones(len(points), bool)
    table = pa.table({"id": ids, "copies": whole.astype(int), "home": whole, "node": whole, "unit": pa.array(list(points))})
    found = vector_duplicates._search(0.9)(table.append_column("neighbours", vector_duplicates._build(table)["neighbours"]))
    wanted = (points @ points.T >= 0.9).sum(axis=1) - 1
    assert wanted.sum() == 800 and np.mean(found["links"].to_numpy()[wanted > 0] == 1) >= 0.99


@pytest.mark.parametrize("documents", [0, 2])
def test_quality_without_labels(spark, scratch, documents):
    rows = [(n, text) for n, text in enumerate([None, "some words"])][:documents]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = queries.document_quality(spark, scratch).collect()
    assert sorted((r["doc_id"], r["score"], r["predicted"]) for r in got) == [(n, 0.5, 1) for n in range(documents)]
