"""Classifiers by held-out accuracy, tokens by SentencePiece itself, archives by round trip, neighbours by brute force."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from featureflow.llm import language, nearest, quality, sentencepieces, warc
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts, words


def test_language_of_held_out_documents(spark):
    d = tables_dir("sf0.01")
    found = language.identified_documents(spark, d).where("held_out")
    docs = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    right, rejected = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and rejected == 0


def test_texts_without_letters_or_far_from_all_languages_are_rejected(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    model = language.train(docs)
    texts = [None, "", "12 %!", "日本語のテキストです。これは別の文字で書かれています"]
    found = [r.x for r in documents(spark, texts).select("doc_id", language.language_of(F.col("text"), model).alias("x")).orderBy("doc_id").collect()]
    assert [x.rejected for x in found] == [True] * 4
    assert [(x.lang, x.score) for x in found[:3]] == [("und", 0.0)] * 3
    assert language.train(docs.where("lang = 'none'")) is None
    assert documents(spark, ["abc"]).select(language.language_of(F.col("text"), None).alias("x")).first().x == ("und", 0.0, False)


def test_quality_of_held_out_documents(spark):
    d = tables_dir("sf0.01")
    scored = quality.documents_quality(spark, d)
    labels = spark.read.parquet(f"{d}/labels.parquet")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.9
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_without_labels_and_with_odd_rows(spark):
    docs = documents(spark, [*odd_texts(), "Good words. " * 9, "$$ 99 || " * 9])
    labels = spark.createDataFrame([(13, 1, "x"), (13, 1, "x"), (14, 0, "x"), (None, 1, "x"), (3, None, "x")], "doc_id long, quality int, text string")
    model = quality.train(docs, labels)
    scored = docs.union(docs).select("doc_id", quality.quality_score(F.col("text"), F.col("n_chars"), model).alias("score")).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert len(scored) == 2 * docs.count() and all(r.score == scores[r.doc_id] for r in scored)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[13] > scores[14]
    assert quality.train(docs, labels.where("quality = 1")) is None
    assert quality.train(docs.where("false"), labels) is None
    assert docs.where("false").select(quality.quality_score(F.col("text"), F.col("n_chars"), model)).count() == 0


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    x, w, v = rng.normal(size=(3, 6)), rng.normal(size=6), rng.normal(size=(6, 2))
    model = quality.FactorisationMachine(np.zeros(6), np.ones(6), 0.5, w, v)
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert model.margin(x) == pytest.approx(0.5 + x @ w + pairs)


def test_features_take_in_odd_texts():
    for text in odd_texts():
        assert np.isfinite(quality.features(text, None)).all()


def test_tokens_are_those_of_sentencepiece_even_in_chunks(spark):
    model = sentencepieces.read_model()
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*odd_texts(), "x" * 700, words(6, 200).replace(" ", ""), "a\nb" * 100]
    docs = documents(spark, texts)
    for chunk in (97, 1 << 16):
        rows = sentencepieces.encode(docs.union(docs), model, chunk_chars=chunk)
        rows = rows.select("doc_id", "token_ids", sentencepieces.decoded(F.col("token_ids"), model).alias("text")).collect()
        assert len(rows) == 2 * len(texts)
        for r in rows:
            text = texts[r.doc_id] or ""
            assert r.text == text
            if "▁" not in text:  # SentencePiece itself takes that character for a space
                assert r.token_ids == reader.encode(text)


def test_archives_give_back_pages_that_hold_record_starts(spark, scratch):
    trap = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "short", "short", "<p>é</p>" * 40, trap, trap * 5 + "end", "x" * 300, "x" * 300, warc.MAGIC * 30, "x" * 300, "\r\n\r\n" * 30]
    rows = [(i * 3, None if i % 4 else f"http://example.com/a b\r\n{i}", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.repartition(2), f"{scratch}/archives")
    got = {r.page_id: r for r in warc.archived_pages(spark, f"{scratch}/archives").collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (text or ""))
        again = len(data) >= 100 and first != i
        want = (i * 3, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first * 3 if again else None)
        assert tuple(got[i * 3]) == want


def test_archives_of_repeated_rows_and_of_none(spark, scratch):
    rows = [(1, "a", "x" * 200), (1, "a", "x" * 200), (2, "b", "x" * 200), (2, "b", "x" * 200), (None, "c", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, f"{scratch}/archives").collect()]
    want = [(1, 200, "response", None)] * 2 + [(2, 200, "revisit", 1)] * 2 + [(None, 1, "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)
    warc.write_archives(pages.where("page_id = 9"), f"{scratch}/none")
    assert warc.archived_pages(spark, f"{scratch}/none").count() == 0


def test_archives_are_read_in_blocks(spark, scratch):
    r = random.Random(1)
    payloads = [warc.MAGIC.join(words(r.random(), r.randint(1, 40)) for _ in range(r.randint(1, 4))) for _ in range(120)]
    records = [f"{warc.MAGIC}WARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(p)}\r\n\r\n{p}{warc.END}" for i, p in enumerate(payloads)]
    with open(f"{scratch}/plain.warc", "w", newline="") as file:
        file.write("".join(records))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = [bytes(r.payload).decode() for r in warc.read_archives(spark, f"{scratch}/plain.warc").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got) == sorted(payloads)


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:160] = vectors[99]
    odd = [None, [0.0] * 12, [1.0, float("nan")] * 6, [None] * 12, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=400).collect()
    hits, queries = 0, range(0, 1500, 20)
    for q in queries:
        score = vectors @ vectors[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score.round(9)))[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(vectors[r.vec_id] @ vectors[q]) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.95 * 10 * len(queries)
    assert {r.query_id for r in found} == set(queries)
