"""Filter audits and sampling, against plain recomputation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

from patronage.llm import filter_audit, resampling

# Made-up documents: a repeated row, copies, NULLs in every column, a long text, and columns with clashing names.
LONG = " ".join(f"word{i % 700}" for i in range(20_000))
DOCS = [
    (1, LONG, "en"), (2, LONG, "de"), (2, LONG, "de"), (3, None, "en"), (4, "", None), (5, "ABC # def", "en"), (6, "ABC # def", "en"),
    (None, "ABC # def", "en"), (7, "a b " * 150, ""), (8, " ".join(f"w{i}" for i in range(250)), "de"), (9, "É x\x0by Straße", "en"),
    (10, " ".join(f"Word{i}" for i in range(300)), "de"), (11, "The cat sat on the mat " * 5, "en"), (12, "The cat sat on the mat " * 5, "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, None), (5, None, 1), (8, 1, 0), (99, 1, 1)]


def _docs(spark, rows=DOCS):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, lang string, mask string, score int").repartition(3)


def _audit_one_by_one():
    quality, toxic = {1: 1, 2: 1, 8: 1}, {2: 1, 5: 1}
    facts = []
    for doc, text, lang in DOCS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other is not None and doc is not None and other < doc and (t or "") == text for other, t, _ in DOCS),
        }
        facts.append((lang or "", {f for f, x in fails.items() if x}, doc in quality, doc in toxic))
    rows, removals = {}, Counter()
    for part in {f[0] for f in facts}:
        own = [f for f in facts if f[0] == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [f for f in own if letter in f[1] and not f[1] & before]
                removals[part, letter] += len(removed)
                rows[part, "".join(order), step] = (
                    sum(not f[1] & {*before, letter} for f in own), len(removed), sum(letter in f[1] and bool(f[1] & before) for f in own),
                    sum(f[1] == {letter} for f in own), sum(f[2] for f in removed), sum(f[3] for f in removed),
                )
    return {(*k, *v, removals[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_applying_the_filters_one_by_one(spark):
    labels = spark.createDataFrame([(*r, "x") for r in LABELS], "doc_id long, quality int, toxic int, part string")
    found = filter_audit.audit_filters(_docs(spark), labels).collect()
    assert len(found) == 3 * 120 * 5 and {tuple(r) for r in found} == _audit_one_by_one()
    assert filter_audit.audit_filters(_docs(spark, []), labels).count() == 0
    assert filter_audit.audit_filters(_docs(spark), labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def _features(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)


def test_resampling_equals_sorting_all_scores(spark):
    target = ["The cat sat", None, "", "mat word1 word2"]
    found = resampling.resample_to_target(
        _docs(spark), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), percent=50, min_words=5
    ).collect()
    features = [_features(text) for _, text, _ in DOCS]
    used, wanted = Counter(b for f, _ in features for b in f), Counter(b for t in target for b in _features(t)[0])
    s, t = used.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((used[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows, entitled = [], []
    for (doc, _, _), (found_in, words) in zip(DOCS, features):
        weight = sum(gain[b] for b in found_in) // len(found_in) if found_in else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(found_in), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        entitled += [rows[-1]] if words >= 5 else []
    order = sorted(entitled, key=lambda r: (-r[3], r[0] is None, r[0]))[: len(entitled) // 2]
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(rows, key=str)
    assert [tuple(r)[:4] for r in sorted((r for r in found if r.rank), key=lambda r: r.rank)] == order
    assert sorted(r.rank for r in found if r.rank) == list(range(1, len(order) + 1))
    nothing = resampling.resample_to_target(_docs(spark, []), spark.createDataFrame([], "text string"))
    assert nothing.count() == 0 and nothing.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_the_kth_key_is_found_among_ties(spark):
    random.seed(3)
    scores = [(random.randint(-5, 5), random.choice([None, *range(40)])) for _ in range(500)]
    rows = spark.createDataFrame(scores, "score long, doc_id long").repartition(4)
    from pyspark.sql import functions as F

    keys = rows.select(resampling._key(F.col("score"), F.col("doc_id")).alias("key"))
    ordered = sorted(scores, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    for k in (1, 2, 137, 499, 500):
        found = resampling.select_kth_key(keys, k, pivots=3)
        assert (-found["order"], found["doc_id"]) == ordered[k - 1]
