"""Operators that compare rows: copies, near duplicates, vectors and URLs, and the pipeline of all."""

from __future__ import annotations

import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import exact_dedup, near_duplicates, url_filter, vector_search


def test_copies_and_the_index(spark):
    # Made-up rows: copies by white space, a repeated row, NULL and empty text, a row without an id.
    rows = [(4, "a  b"), (2, "a\n b"), (2, "a\n b"), (7, None), (6, ""), (9, "c"), (None, "c"), (None, "d"), (3, "a\u00a0b")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, kept int")
    index = exact_dedup.new_digest_index(spark)
    found = [tuple(r)[:4] for r in exact_dedup.deduplicate_batch(docs, index).collect()]
    expected = [
        (4, 2, 3, False), (2, 2, 3, True), (2, 2, 3, False), (7, 6, 2, False), (6, 6, 2, True),
        (9, 9, 2, True), (None, 9, 2, False), (None, None, 1, True), (3, 3, 1, True),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    again = [tuple(r)[:4] for r in exact_dedup.deduplicate_batch(docs, index).collect()]
    assert sorted(again, key=str) == sorted(expected, key=str)
    later = spark.createDataFrame([(1, "a b"), (8, "new")], "doc_id long, text string")
    assert {tuple(r)[:4] for r in exact_dedup.deduplicate_batch(later, index).collect()} == {(1, 2, 1, False), (8, 8, 1, True)}
    assert spark.table(index).count() == 6
    kept = exact_dedup.keep_distinct_texts(docs, exact_dedup.new_digest_index(spark))
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("2", "a\n b"), ("3", "a\u00a0b"), ("6", ""), ("9", "c"), ("None", "d"),
    ]
    digest = docs.where("doc_id = 4").select(F.hex(exact_dedup.text_digest(F.col("text")))).first()[0]
    assert digest.lower() == hashlib.sha256(b"a b").hexdigest()


def test_a_reopened_index_still_knows_its_texts(spark, scratch):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    exact_dedup.open_digest_index(spark, "digests_first", scratch, 8)
    assert exact_dedup.deduplicate_batch(docs, "digests_first").where("kept").count() == 1000
    spark.sql("DROP TABLE digests_first")  # as in a new session; the files stay
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        exact_dedup.open_digest_index(spark, "digests_again", scratch)
        later = docs.withColumn("doc_id", F.col("doc_id") + 5000)
        assert exact_dedup.deduplicate_batch(later, "digests_again").where("kept").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def _shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_near_duplicates_equal_comparing_all_pairs(spark, threshold):
    random.seed(7)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(random.randint(20, 200))]
        for _ in range(random.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(random.randint(0, 4 if threshold == 0.8 else 12)):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "one two", "One, two!", None, "", "...", "漢字 テスト"]
    random.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    sets = [_shingles(t) for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= threshold * (len(sets[i]) + len(sets[j]) - common):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    expected = {(i, root[i], links[i]) for i in range(len(texts))}
    # Blocks of four rows, so that larger groups are cut into parts.
    assert {tuple(r) for r in near_duplicates.join_near_duplicates(docs, threshold, block_rows=4).collect()} == expected
    kept = near_duplicates.keep_one_of_each_class(docs, threshold)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns


def test_bands_follow_the_threshold():
    assert [near_duplicates.band_bytes(t) for t in (0.9, 0.8, 0.5, 0.1)] == [6, 5, 2, 1]
    with pytest.raises(ValueError, match="0.01"):
        near_duplicates.band_bytes(0.01)


def test_pruning_keeps_pairs_at_the_threshold():
    least = near_duplicates.least_matches(0.8, 1e-6)
    assert 0 < least[15] < 12 and 75 < least[150] < 120
    rng = np.random.RandomState(1)
    a = rng.randint(0, 256, (300, 150)).astype(np.uint8)
    b = np.where(rng.rand(300, 150) < 0.8, a, rng.randint(0, 256, (300, 150))).astype(np.uint8)
    i, j = near_duplicates.possible_pairs(a, b, False, least)
    assert set(zip(i.tolist(), j.tolist())) == {(k, k) for k in range(300)}


def test_top_inner_products_equal_brute_force(spark):
    random.seed(8)
    vectors = {i: [random.randint(-3, 3) for _ in range(4)] for i in range(300)}
    vectors.update({i: vectors[0] for i in range(50, 120)})  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [(5, rows[5][1]), (40, [3.0, 3.0, 3.0, 3.0])]  # ids that repeat
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("inf")] * 4), (1003, [float("nan")] * 4), (None, [1.0] * 4), (1004, []), (1020, [2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table = table.select("vec_id", vector_search.scaled_vector(F.col("embedding"), 1).alias("vector"), F.lit("x").alias("score"))
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, 7, query_rows=6, candidate_rows=64)
    expected = []
    for own, (q, query) in enumerate(rows):
        if q % 20 == 0:
            scores = sorted((-int(np.dot(query, v)), i) for row, (i, v) in enumerate(rows) if row != own)[:7]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_url_rules_equal_plain_comparison(spark):
    urls = [
        "http://a.example.net/en/1?x=/", "HTTPS://Example.NET/en", "x://net/", "x://net", "http://mynet/", "http://a.org/fr/#en",
        "http://example.com/de/x", "http://badexample.com/de/x", "http://example.com?/de/", None, "", "no scheme", "://", "a://b://net/",
        "http://a.net:80/", "http://ÀB.net/é",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {tuple(r) for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE pages (page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", list(enumerate(urls)))
    expected = {(p, h or "", q or "", r, v) for p, h, q, r, v in con.execute(url_filter.PAGE_URL_VERDICTS_SQL).fetchall()}
    assert found == expected


def test_urls_without_a_rule_are_allowed_whatever_the_filters_say_of_null(spark, monkeypatch):
    class AcceptsNull:
        def __init__(self, listed, universe):
            self.keys = [r["key"] for r in listed.collect()]

        def contains(self, key):
            return key.isNull() | key.isin(self.keys)

    monkeypatch.setattr(url_filter, "build_cascade", AcceptsNull)
    pages = spark.createDataFrame([(1, "https://a.invalid/x"), (2, None)], "page_id long, url string")
    assert {r["verdict"] for r in url_filter.judge_urls(pages, url_filter.RULES).collect()} == {"allow"}


def test_cascade_is_exact_for_all_known_keys(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("hash(key) % 50 = 0")
    cascade = url_filter.build_cascade(listed, universe, error=0.1)
    assert len(cascade.levels) > 2
    found = universe.where(cascade.contains(F.col("key")))
    assert found.count() == listed.count() and found.join(listed, "key", "left_anti").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_drops_copies_and_keeps_the_rest(spark, data_dir):
    import corpus_pipeline

    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, root), "test")
        assert kept.columns == docs.columns, name
    distinct = docs.select(exact_dedup.text_digest(F.col("text"))).distinct().count()
    assert 0.8 * distinct < kept.count() <= distinct
    packed = corpus_pipeline.pack_sequences(spark, kept, root)
    assert packed.select("doc_id").distinct().count() == kept.count()
