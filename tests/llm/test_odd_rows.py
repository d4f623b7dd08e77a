"""Corpus operators on repeated and missing ids, clashing names and empty tables."""

from __future__ import annotations

import gzip

import pytest

import corpus_pipeline
from glasshouse.llm import chat, decontaminate, licenses, mixing, near_duplicates, quality, url_filter, vector_search, warc

A = "one two three four five six seven eight nine ten eleven twelve"
B = "red green blue black white pink brown grey gold silver bronze violet"


def test_shared_ids_lose_no_text(spark):
    docs = spark.createDataFrame([(1, A), (2, A), (2, B), (3, B), (4, None), (None, A), (5, "x"), (5, "x")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, A), (2, B), (4, None), (None, A), (5, "x")], key=str)


def test_an_id_links_its_texts(spark):
    docs = spark.createDataFrame([(1, A), (2, A), (2, B), (3, B), (4, "other")], "doc_id long, text string")
    found = near_duplicates.similar_groups(docs).select("doc_id", "component_id").distinct().collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_vectors_with_missing_and_shared_ids(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.5, 0.5]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, v array<float>")
    rows = vector_search.quantized(vectors, "vec_id", "v")
    found = vector_search.top_matches(rows, rows.where("vec_id = 0"), 1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 128 * 256)]


def test_mixing_rows_without_ids_and_with_clashing_names(spark):
    docs = spark.createDataFrame([(None, "web", f"w{i} " * 3, i) for i in range(1000)], "doc_id long, source string, text string, threshold int")
    weights = spark.createDataFrame([("web", 1)], "source string, weight int")
    taken = mixing.mix_sources(docs, weights).collect()
    assert sorted(r.threshold for r in taken) == list(range(1000))
    assert abs(sum(r.size * r.repeats for r in taken) - 4500) <= 3


def test_own_columns_survive(spark):
    docs = spark.createDataFrame([(1, f"start {A} end of a text that goes on for a good while after it all", "i", 7, "k", "s")],
                                 "doc_id long, text string, items string, n_words int, _key string, spans string")
    items = spark.createDataFrame([("q", A)], "item_id string, text string")
    clean = decontaminate.remove_passages(docs, items).collect()
    assert [tuple(r) for r in clean] == [(1, "start  end of a text that goes on for a good while after it all", "i", 7, "k", "s")]
    model = quality.fit_text_model(docs, spark.createDataFrame([], "doc_id long, target boolean"))
    assert quality.resample(docs, model).select(*docs.columns).collect() == docs.collect()


def record(version: str, page: int) -> bytes:
    body = f"HTTP/1.1 200 OK\r\n\r\npage {page} says WARC/1.0\r\n and WARC/1.1".encode()
    head = f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def test_both_archive_versions(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.warc.gz").write_bytes(gzip.compress(record("1.1", 5) + record("1.0", 6)))
    assert sorted(r.page_id for r in warc.read_archives(spark, str(tmp_path / "a")).collect()) == [5, 6]
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "x.warc.gz").write_bytes(gzip.compress(b"no archive\r\n" + record("1.0", 6)))
    with pytest.raises(Exception, match="doesn't start with a WARC"):
        warc.read_archives(spark, str(tmp_path / "b")).collect()


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    vectors = spark.createDataFrame([], "vec_id long, weights array<long>")
    assert vector_search.top_matches(vectors, vectors).collect() == []
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
    model = url_filter.fit_url_model(spark.createDataFrame([("http://a.b/c", True), ("http://d.e/f", False)], "url string, blocked boolean"))
    assert url_filter.judge_urls(pages, [], model).collect() == []
    assert licenses.find_licenses(docs, spark.createDataFrame(licenses.NOTICES, "license string, text string")).collect() == []
    empty = quality.fit_text_model(docs, spark.createDataFrame([], "doc_id long, target boolean"))
    assert quality.resample(docs, empty).collect() == []
