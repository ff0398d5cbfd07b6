"""SimHash groups against comparing every pair, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from stockplan.llm import components, simhash

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  words"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(150)]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            near = list(base)
            near[rng.randrange(150)] = rng.choice(words)
            texts.append(" ".join(near))
    texts.append("long " * 60_000)
    return texts


def by_hand(texts, distance):
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if bin((a ^ prints[j]) & (2**64 - 1)).count("1") <= distance:
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: top(i) for i in range(len(texts))}


@pytest.mark.parametrize("distance,most_in_half", [(4, 2000), (4, 1), (2, 2000)])
def test_groups_equal_comparing_all_pairs(spark, distance, most_in_half):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = simhash.near_duplicates(docs, distance=distance, most_in_half=most_in_half).collect()
    assert {r.doc_id: r.component_id for r in rows} == by_hand(texts, distance)
    assert {r.fingerprint for r in rows if r.doc_id < 3} == {"0" * 16}


def test_neighbours_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.linked_fingerprints(spark.range(1000).withColumnRenamed("id", "bits")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_groups_and_links_are_not_broadcast(spark, capsys):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(made_up_texts())], SCHEMA)
    simhash.near_duplicates(docs).explain()
    links = spark.range(1000).selectExpr("id + 1 as high", "id as low")
    components._through_smallest(components._towards_smallest(links)).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 4 and "Broadcast" not in plan


def test_hash_is_the_one_spark_computes(spark):
    run = "some four word run é"
    value = spark.range(1).select(F.hex(F.xxhash64(F.lit(run)))).first()[0]
    assert f"{simhash.fingerprint(run.encode(), 9) & (2**64 - 1):016X}" == value.zfill(16)


def test_one_of_each_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame(
        [(3, "same text", "a", 1), (2, "same text", "b", 2), (2, "same text", "b", 2), (None, "same text", "c", None)], SCHEMA)
    rows = simhash.one_of_each(docs).collect()
    assert sorted((r.doc_id or -1, r.fingerprint) for r in rows) == [(-1, "c"), (2, "b")]
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_do_not_replace_each_other(spark):
    shared, alone, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("shared", "alone", "other"))
    rows = [(3, shared), (5, shared), (5, alone), (5, alone), (5, other), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, shared), (5, alone), (5, other), (None, shared)], key=str)
