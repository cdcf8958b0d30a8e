"""Estimates, seeded draws, imputation and linkage checked against exact or brute-force answers."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.operators import learning, linkage
from patronage.schema import BAND_PROFESSIONS
from patronage.sources.tables import with_row_identity


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/customer_rows.parquet")


def test_rows_of_a_partitioned_table_have_identities_of_their_own(spark, odd, scratch):
    odd.write.partitionBy("ds").parquet(scratch)
    stored = with_row_identity(spark.read.parquet(scratch), "uid")
    assert stored.select("uid").distinct().count() == odd.count()


def test_imputation_on_held_out_rows(spark, odd):
    labelled = odd.where("job is not null and created_at is not null")
    salted = labelled.withColumn("_u", F.pmod(F.xxhash64(*labelled.columns), F.lit(10)))
    train, held = salted.where("_u < 8").drop("_u"), salted.where("_u >= 8").drop("_u")
    model = learning.fit_profession_model(train)
    pred = learning.impute_profession(held.select("created_at", "job"), model)
    rows = pred.select(F.hour("created_at").alias("h"), "predicted_job").collect()

    def band(h):
        return "morning" if 8 <= h <= 12 else "evening" if 18 <= h <= 20 else "other"

    fits = sum(1 for r in rows if r["predicted_job"] in BAND_PROFESSIONS[band(r["h"])])
    assert fits >= 0.95 * len(rows)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_fuzzy_matching_links_spellings_of_one_person(spark):
    # Made-up profiles for the test: one person under two emails and one without an email.
    rows = [
        ("Jürgen", "Müller", "0555 123 4567", "Hauptstr. 1", "j@example.com"),
        ("JUERGEN", "Mueller", "+49 555 1234567", None, "jm@example.com"),
        ("Jürgen", "Müller", None, "hauptstr 1", None),
        ("Anna", "Lee", "0555 999 0000", "Elm St 2", "anna@example.com"),
    ]
    df = spark.createDataFrame(rows, "first_name string, last_name string, phone_number string, address string, email string")
    out = linkage.match_people(df).collect()
    assert {r["email"] for r in out} == {"j@example.com", "jm@example.com", None}
    assert len({r["person_id"] for r in out}) == 1


def test_matching_keeps_all_letters_and_has_no_limit_on_names(spark):
    # Made-up profiles for the test: one wrong letter, another script, and an email that several people use.
    rows = [
        ("Karin", "Holm", None, "Elm St 2", "k@example.com"),
        ("Karen", "Holm", None, "elm st. 2", "k2@example.com"),
        ("Анна", "Орлова", None, "ул. Мира 12", "anna@example.com"),
        ("Анна", "Орлова", None, "ул. Мира, 12", None),
        ("Анна", "Орлова", None, "ул. Садовая 12", "other@example.com"),
        *[(name, "Shared", str(i) * 8, None, "desk@example.com") for i, name in enumerate(["Ada", "Bert", "Cleo", "Dora"])],
    ]
    df = spark.createDataFrame(rows, "first_name string, last_name string, phone_number string, address string, email string")
    found = {}
    for r in linkage.match_people(df).collect():
        found.setdefault(r["person_id"], set()).add(r["email"])
    assert sorted(found.values(), key=str) == sorted([{"k@example.com", "k2@example.com"}, {"anna@example.com", None}], key=str)


def test_matching_compares_the_part_of_a_name_that_is_known(spark):
    # Made-up profiles for the test: names without one part, at the contacts of one person or of two.
    rows = [
        ("Alora", "Eckley", "0555 1111", "Elm St 2", "alora@example.com"),
        ("Alora", None, "0555 1111", "Elm St 2", None),
        (None, "Eckly", "0555 1111", "elm st. 2", "e@example.com"),
        ("Alora", None, "0555 1111", "Oak St 9", "one-contact@example.com"),
        ("Bert", None, "0555 1111", "Elm St 2", "other-name@example.com"),
        ("Anna", "Lee", "0555 2222", "Elm St 3", "anna@example.com"),
        ("Bob", "Lee", "0555 2222", "Elm St 3", "bob@example.com"),
        (None, "Lee", "0555 2222", "Elm St 3", None),
        ("Cleo", None, "0555 3333", "Elm St 4", "cleo@example.com"),
        ("Cleo", None, "0555 3333", "Elm St 4", None),
    ]
    df = spark.createDataFrame(rows, "first_name string, last_name string, phone_number string, address string, email string")
    found = {}
    for r in linkage.match_people(df).collect():
        found.setdefault(r["person_id"], set()).add(r["email"])
    expected = [{"alora@example.com", None, "e@example.com"}, {"cleo@example.com", None}]
    assert sorted(found.values(), key=len) == sorted(expected, key=len)


def test_components_of_a_long_chain_and_separate_pieces(spark):
    # A chain of 200 emails where each shares a phone with the next, plus an isolated pair.
    rows = [(f"e{i:03d}", f"p{i}") for i in range(200)] + [(f"e{i + 1:03d}", f"p{i}") for i in range(199)]
    rows += [("x1", "q"), ("x2", "q"), ("y", None)]
    df = spark.createDataFrame(rows, "email string, phone_number string")
    got = {r["email"]: (r["cluster"], r["cluster_size"]) for r in linkage.link_emails_by_phone(df).collect()}
    assert all(got[f"e{i:03d}"] == ("e000", 200) for i in range(200))
    assert got["x1"] == got["x2"] == ("x1", 2)
    assert got["y"] == ("y", 1)


def test_walk_in_customers_of_one_name_stay_apart(spark):
    # Made-up profiles: two people of one name behind the shop's placeholder email, one of them also with an own email.
    rows = [
        ("Anna", "Meier", "0555 1", "1 Oak St", "walkin@shop.example"), ("Anna", "Meier", "0555 2", "2 Elm St", "walkin@shop.example"),
        ("Anna", "Meier", "0555 2", "3 Fir St", "anna@example.com"),
    ]
    df = spark.createDataFrame(rows, "first_name string, last_name string, phone_number string, address string, email string")
    assert sorted(r["phone_number"] for r in linkage.match_people(df).collect()) == ["0555 2", "0555 2"]


def test_a_key_of_very_many_nodes_is_split_without_losing_a_link(spark):
    edges = spark.range(5000).selectExpr("format_string('n%05d', id) AS node", "IF(id < 4000, 'hot', concat('k', id div 2)) AS key")
    edges = edges.union(spark.sql("SELECT 'n04999', 'hot'"))
    split = linkage.split_hot_keys(edges, 100)
    assert split.groupBy("key").count().agg({"count": "max"}).first()[0] < 200
    found = linkage.connected_components(edges, hot_rows=100).groupBy("component").count()
    sizes = {r["component"]: r["count"] for r in found.collect()}
    assert sizes.pop("n00000") == 4002 and set(sizes.values()) == {2} and len(sizes) == 499


def test_profiles_of_one_name_are_matched_without_storing_every_spelling_of_each(spark):
    # Made-up profiles: one long name at one address and phone, each time with another email.
    df = spark.range(4000).selectExpr(
        "'Annabella-Charlotte' AS first_name", "'Hollingsworth-Featherstone' AS last_name", "'0555 1234' AS phone_number",
        "'1 Oak St' AS address", "concat(id, '@mail.example') AS email",
    )
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    stored = lambda: sum(path.stat().st_size for path in Path(folder).rglob("*") if path.is_file())
    before = stored()
    people = linkage.match_people(df).groupBy("person_id").count().collect()
    assert [r["count"] for r in people] == [4000]
    assert stored() - before < 4000 * 2000
