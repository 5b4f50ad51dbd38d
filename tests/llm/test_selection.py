"""License notices, neighbours, source mix, language and quality on small tables."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from migrakit.llm.language import ByteNetwork, document_languages, language, train_language_model
from migrakit.llm.licenses import BASE_NOTICES, MORE_NOTICES, find_notices, scan_licenses
from migrakit.llm.mixing import repeat_by_source, source_targets, take_by_source, word_count
from migrakit.llm.neighbours import MultiIndex, fit_codes, nearest_neighbours
from migrakit.llm.quality import LinearScorer, document_quality, quality, train_quality_model

DATA = os.environ["TEST_DATA_DIR"]


def test_license_places_equal_a_plain_word_search(spark):
    texts = ["Released under the MIT License, or MIT\nlicense.", "gnu general-public license cc by nc", "xmit license mit licenses",
             None, "", "é cc by", "CC BY " * 50, "MIT Licence"]  # made up
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for r in scan_licenses(rows).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, n.label) for n in BASE_NOTICES for i in range(len(words)) if words[i : i + n.phrase.count(" ") + 1] == n.phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert r.first_word == min((i for i, _ in places), default=None) and r.last_word == max((i for i, _ in places), default=None)
    assert scan_licenses(rows.where("doc_id = 7")).first().labels == "mit"


@pytest.mark.parametrize(
    "text, label, edits, span",
    [  # made up
        ("Is it an MIT  Licence?", "mit", 1, "MIT  Licence"),
        ("é\n(GNU Genral Public-Licence)", "gpl", 2, "GNU Genral Public-Licence"),
        ("the Apache License.", "apache", 0, "Apache License"),
        ("BSD 3-clause licence", "bsd", 1, "BSD 3-clause licence"),
        ("a kit license, a bit license, it license", None, 0, ""),
        ("psd 3 clause license", None, 0, ""),
    ],
)
def test_edits_and_spans_of_notices(text, label, edits, span):
    found = find_notices(text.encode(), BASE_NOTICES + MORE_NOTICES)["notices"]
    assert [(n["label"], n["edits"], text[n["start"] : n["end"]]) for n in found] == ([(label, edits, span)] if label else [])


def test_index_finds_all_codes_within_a_radius():
    draw = np.random.default_rng(2)
    codes = draw.integers(0, 256, (3000, 8), np.uint8)
    codes[1000:2000] = codes[:1000] ^ (1 << draw.integers(0, 8, (1000, 8))).astype(np.uint8)
    index = MultiIndex(codes)
    for radius in (0, 1, 7, 8, 20, 64):
        for code in codes[::500]:
            near = [i for i, other in enumerate(codes) if sum(int(a ^ b).bit_count() for a, b in zip(code, other)) <= radius]
            assert index.within(code, radius).tolist() == near


def test_neighbours_find_nine_of_ten_and_rank_exactly(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(2000, 24)).astype("f4")
    points[5] = points[6] = points[100]
    rows = [(i, p.tolist(), 0.5) for i, p in enumerate(points)] + [(3000, None, 0.0), (3100, [0.0] * 24, 0.0), (3200, [float("nan")] * 24, 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double").repartition(4)
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 100][:2] == [5, 6]
    hits = 0
    for q in range(0, 2000, 100):
        apart = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        apart[q] = np.inf
        mine = [r for r in found if r.query_id == q]
        assert [r.rank for r in mine] == list(range(1, 11)) and np.allclose([r.score for r in mine], apart[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(np.argsort(apart, kind="stable")[:10].tolist()))
    assert len(found) == 200 and hits >= 180
    in_blocks = nearest_neighbours(table, table.where("vec_id % 100 = 0"), block_rows=6).orderBy("query_id", "rank").collect()
    assert in_blocks == found
    few = table.where("vec_id < 4 OR vec_id >= 3000")
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 3
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_radius_suits_all_rows_when_a_dense_cluster_comes_first():
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.normal(size=24) + 0.05 * draw.normal(size=(400, 24)), draw.normal(size=(3600, 24))])
    codes = fit_codes(points, 10)
    packed, within = codes.encode(points), []
    for q in range(0, 4000, 40):
        nearest = np.argsort(((points - points[q]) ** 2).sum(1))[1:11]
        within += (np.bitwise_count(packed[nearest] ^ packed[q]).sum(1) <= codes.radius).tolist()
    assert np.mean(within) >= 0.9


def test_targets_equal_sharing_by_hand(spark):
    sizes = {"A": 5000, "Z": 10, "a": 700, "b": 0, "é": 90, "\uffee": 3000, "\U0001f600": 400, None: 1200}
    weights, open_sources, given = dict(zip(sizes, [3, 1, 2] * 3)), set(sizes), {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(given.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not above:
            break
        given |= {s: 2 * sizes[s] for s in above}
        open_sources -= above
    rows = spark.createDataFrame([(s, s or "", n) for s, n in reversed(sizes.items())], "source string, key string, source_size long")
    found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(given | share)


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "word " * (1 + i % 13), s, 1) for i, s in enumerate((["a"] * 800 + ["b"] * 300 + [None] * 200 + ["c"] * 5))] + [(None, None, "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = take_by_source(docs).withColumn("words", word_count("text")).groupBy("source", "mix.source_size", "mix.target").agg(
        F.sum("words").alias("own"), F.sum(F.col("words") * F.col("mix.times")).alias("taken"), F.max("mix.times").alias("most")
    ).collect()
    assert abs(sum(r.target for r in taken) - 1.5 * sum(r.own for r in taken)) < 1e-6
    for r in taken:
        assert r.own == r.source_size and r.target <= 2 * r.own and r.most <= 2 and abs(r.taken - r.target) <= 0.02 * r.target + 13
    repeated = repeat_by_source(docs)
    assert repeated.columns == docs.columns and repeated.exceptAll(repeat_by_source(docs)).count() == 0
    assert repeat_by_source(docs.limit(0)).count() == 0


def test_network_gradients_match_differences():
    network = ByteNetwork(["a", "b"], 3)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    draw = np.random.default_rng(0)
    data, wanted = draw.integers(60, 64, (5, 7)).astype(np.uint8), draw.integers(0, 2, 7)
    loss = lambda: -np.log(network.label_bytes(data)[:, wanted, np.arange(7)]).mean()
    for name, slope in network.gradients(data, wanted).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight = network.weights[name]
        weight[at] += 1e-2
        up = loss()
        weight[at] -= 2e-2
        assert abs((up - loss()) / 2e-2 - slope[at]) < 1e-3 + 0.02 * abs(slope[at]), name
        weight[at] += 1e-2


def test_held_out_languages_are_found(spark):
    path = f"{DATA}/sf0.01"
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, path).where("held_out").join(truth, "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total


def test_copies_leave_room_for_other_training_texts(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(ByteNetwork, "fit", lambda self, texts, wanted, steps: learned.extend(texts))
    texts = ["all rights reserved"] * 1000 + [f"sentence number {i}" for i in range(30)]  # made up
    train_language_model(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    assert sorted(learned) == sorted({t.encode() for t in texts})


def test_texts_without_letters_and_without_a_model(spark):
    rows = spark.createDataFrame([("12 !",), (None,), ("",), ("abc",)], "text string")
    assert {r[0].lang_pred for r in rows.select(language("text", train_language_model(rows.withColumn("lang", F.lit(None).cast("string"))))).collect()} == {"und"}
    network = ByteNetwork(["x"])
    assert [r[0].lang_pred for r in rows.select(language("text", network)).collect()] == ["und", "und", "und", "x"]


def test_quality_agrees_with_labels_it_never_saw(spark):
    path = f"{DATA}/sf0.1"
    judged = document_quality(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_copies_leave_room_in_the_scorers_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(LinearScorer, "fit", lambda features, good: sizes.append((len(features), len({v.tobytes() + p.tobytes() for p, v in features}))))
    texts = ["all rights reserved"] * 1000 + [f"sentence number {i}" for i in range(30)]  # made up
    train_quality_model(spark.createDataFrame([(t,) for t in texts], "text string"), sample_rows=100)
    train_quality_model(spark.createDataFrame([(t,) for t in texts[:1000]], "text string"), sample_rows=100)
    assert sizes == [(31, 31), (1, 1)]


def test_quality_of_odd_rows(spark):
    rows = spark.createDataFrame([(None,), ("",), (" \n",)], "text string")
    assert [r[0] for r in rows.select(quality("text", train_quality_model(rows))).collect()] == [0.0] * 3
    assert train_quality_model(rows.limit(0)) is None


def test_pipeline_stages_keep_columns_and_take_no_rows(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), DATA).columns == docs.columns, name
        assert stage(spark, docs.limit(0), DATA).count() == 0, name
    result = corpus_pipeline.run(spark, f"{DATA}/sf0.001")
    assert 0 < result.count() <= 2 * docs.count()


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b", "s", i, i) for i in range(40)], "doc_id long, text string, source string, mix long, own long")
    mixed = repeat_by_source(docs)
    assert mixed.columns == docs.columns and mixed.where("mix <> doc_id OR own <> doc_id").isEmpty() and mixed.count() > 40
