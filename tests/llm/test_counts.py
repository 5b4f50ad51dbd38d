"""Clusters and the filter audit against plain versions of both."""

import hashlib
import math
import random
import re
from itertools import permutations

from migrakit.llm.clusters import centroid_clusters
from migrakit.llm.filter_audit import audit_filters, share_weights


def plain_clusters(rows, k, rounds):
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    ranked = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in ranked[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(xs) // len(members) for xs in zip(*members)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = sum(d for _, _, d in found)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(
        ((i or -1, n, d, sum(e for _, m, e in found if m == n), inertia, digest[n]) for i, n, d in found), key=str
    )


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 4, 0.5) for _ in range(64)]) for i in range(1, 150)]
    rows += [(200, rows[0][1]), (200, rows[0][1]), (None, rows[3][1]), (201, [0.0] * 64), (202, [0.0] * 63), (203, None),
             (204, []), (205, [None] + [1.0] * 63), (206, [math.nan] * 64), (207, [-math.inf] * 64)]
    rows = [(i, v and [x if x is None else float(x) for x in v]) for i, v in rows]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, cluster int, vector int")
    got = sorted(((r[0] or -1, *r[1:]) for r in centroid_clusters(df, clusters=12, rounds=3).collect()), key=str)
    assert got == plain_clusters(rows, 12, 3)
    few = centroid_clusters(df.where("vec_id < 4"))
    assert sorted(r.distance for r in few.collect()) == [0, 0, 0]
    assert centroid_clusters(df.where("vec_id > 900")).collect() == []


def plain_audit(docs, good, toxic):
    first, fails = {}, []
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search("[#$%&*|]", text)), first[text] < i]
        fails.append((i, source or "", {f for f, failed in zip("ABCDE", tests) if failed}))
    out, shares = {}, {}
    for part in {p for _, p, _ in fails}:
        here = [(i, f) for i, p, f in fails if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = sum(name in f for _, f in here)
                out[part, order, step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in here),
                                          sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    return {(p, o, s, *v, shares[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["#", "A|B", "LOUD", "é"]
    docs = [(i, " ".join(rng.choices(words[: rng.choice([20, 84])], k=rng.choice([5, 60, 90]))), rng.choice(["a", "b", None, ""])) for i in range(80)]
    docs += [(100 + i, docs[i % 3][1], "a") for i in range(30)] + [(200, None, "c"), (201, "", "a"), (202, " \t\n", "c"), (203, "x\x1cy", "c")]
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 120, 2)] + [(1, None, None), (3, 1, 1), (3, 1, 1), (999, 1, 1)]
    df = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, source string, good int, part int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(df, marks)
    expected = plain_audit(docs, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(expected)
    assert audit_filters(df.limit(0), marks).collect() == []


def test_shares_of_equal_filters_are_equal():
    weights = share_weights(3)
    assert all(sum(row[c] * (c > 0) for c in range(8)) * 3 == 1 for row in weights)
