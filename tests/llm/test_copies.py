"""Fingerprints, near copies and their groups against brute force on small tables."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from migrakit.llm.components import connected_components
from migrakit.llm.fingerprints import Fingerprint, compare_with_next, fingerprint
from migrakit.llm.simhash import drop_near_copies, group_near_copies, near_links, simhash_of


def reachable(nodes, links):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_cycles_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (101, 100), (7, 7), (-5, 200)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    wanted = reachable({n for link in links for n in link}, links)
    assert {r.node: r.root for r in found} == wanted and len(found) == len(wanted)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_links_connect_all_near_fingerprints(spark, distance):
    base = [0, -1, 0x0123456789ABCDEF, 0x0F0F0F0F0F0F0F0F]
    flip = lambda x, places: x ^ sum((1 << p) - (1 << 64 if p == 63 else 0) for p in places)
    bits = {flip(b, range(start, 64, step)[:n]) for b in base for n in range(8) for start, step in ((0, 1), (3, 9), (62, 1), (20, 3))}
    near = [(a, b) for a, b in itertools.combinations(bits, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    prints = spark.createDataFrame([(b, 1 + b % 3) for b in bits], "bits long, n long")
    found = [tuple(r) for r in near_links(prints, distance).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= distance for a, b in found)
    assert reachable(bits, found) == reachable(bits, near)


def test_near_copies_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text + " more", "b"), (9, text.upper(), "c"), (7, None, "d"), (6, " \n", "e"),
            (8, "other words here", "f"), (8, "other words here", "f"), (None, "lone", "g")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    groups = {r.doc_id: r.component_id for r in group_near_copies(docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 7: 6, 6: 6, 8: 8, None: None}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.bits) for r in kept.collect()) == [(0, "g"), (3, "b"), (6, "e"), (8, "f")]
    assert drop_near_copies(docs.limit(0)).count() == group_near_copies(docs.limit(0)).count() == 0


def test_short_texts_are_one_shingle(spark):
    whole = spark.range(1).select(F.xxhash64(F.lit("two words"))).first()[0]
    assert simhash_of(b"Two\n words ") == whole and simhash_of(b"") == 0


@pytest.mark.parametrize("words", [1, 4])
def test_bits_are_those_of_over_half_the_shingles(words):
    draw = random.Random(4)
    for length in (4, 5, 6, 7, 50, 900):
        own = draw.choices(["Ä", "Be", "ce\u00a0d", "DE", "e"], k=length)  # a no-break space parts no words
        lower = ["".join(c.lower() if c.isascii() else c for c in w) for w in own]
        hashes = [xxh64_intdigest(" ".join(lower[i : i + words]), 42) for i in range(length - words + 1)]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_of("\t ".join(own).encode(), words) & (2**64 - 1) == bits


def test_fingerprints_add_and_subtract_paragraphs():
    a, b, c = "one two three four", "", "five six"
    assert str(fingerprint(f"{a}\n{b}\n{c}")) == str(Fingerprint.of([c, a, b]))
    assert str(Fingerprint.of([a, b, c]) - Fingerprint.of([b])) == str(Fingerprint.of([a]) + Fingerprint.of([c]))
    assert str(Fingerprint.of([a, a])) != str(Fingerprint.of([a]))
    assert str(Fingerprint.parse(str(fingerprint(a)))) == str(fingerprint(a))


def test_likeness_follows_shared_text():
    words = [f"w{i}" for i in range(2000)]
    own = fingerprint(" ".join(words))
    near = [own.likeness(fingerprint(" ".join(words[k:] + [f"x{i}" for i in range(k)]))) for k in (0, 500, 1000, 2000)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and abs(near[2] - 0.5) < 0.2 and near[3] < 0.3


def test_likeness_estimates_the_triples_in_common():
    draw, off = random.Random(6), []
    for n in range(40):
        shared = [str(draw.random()) for _ in range(30 * n)]
        texts = [" ".join(shared + [str(draw.random()) for _ in range(1200 - 30 * n)]) for _ in "ab"]
        a, b = (Counter(zip(w, w[1:], w[2:])) for w in map(str.split, texts))
        squares = sum(c * c for x in (a, b) for c in x.values())
        exact = 1 - sum((a[t] - b[t]) ** 2 for t in a | b) / squares
        off.append(fingerprint(texts[0]).likeness(fingerprint(texts[1])) - exact)
    assert max(map(abs, off)) < 0.35 and abs(sum(off) / len(off)) < 0.05


def test_likeness_of_a_word_repeated_very_often():
    often, less = fingerprint("word " * 100_000), fingerprint("word " * 30_000)
    assert abs(often.likeness(less) - (1 - 70_000**2 / (100_000**2 + 30_000**2))) < 0.001
    assert Fingerprint.parse(str(often)).likeness(less) == often.likeness(less)


def test_next_document_across_ranges(spark):
    texts = {i: "é" * (i % 5) + f"text {i}" for i in range(0, 400, 3)} | {401: None}
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, key string")
    found = {r.doc_id: r for r in compare_with_next(docs.repartition(7)).collect()}
    from hashlib import sha256

    ids = sorted(texts)
    for own, after in zip(ids, [*ids[1:], ids[0]]):
        text, half = texts[own] or "", len(texts[own] or "") // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert found[own].edited_sha256 == sha256(edited.encode()).hexdigest() and found[own].n_chars == len(text)
    assert len(found) == len(texts)
    assert compare_with_next(docs.limit(1)).first().near_next == 1
    assert compare_with_next(docs.limit(0)).count() == 0
