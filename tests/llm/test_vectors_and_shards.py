"""Whitening and codes of embeddings against plain numpy, shards against the laws they keep.

All vectors, ids and texts here are made up for the tests.
"""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from countersnap.llm import codes, sharding, whitening
from countersnap.llm.spectrum import count_above, leading

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, grid string, error string, whitened string"


@pytest.fixture(scope="module")
def rows():
    """Vectors in two clouds, copies, repeated and null ids, null labels, and unusable vectors."""
    rng = np.random.default_rng(3)
    clouds = rng.normal(size=(2, 16)) * 0.4
    vectors = [(clouds[i % 2] + rng.normal(size=16) * 0.2).astype(np.float32).tolist() for i in range(300)]
    ids = [*range(250), *[7] * 30, *[None] * 20]
    out = [(i, v, n % 3 or None, "a", "b", "c") for n, (i, v) in enumerate(zip(ids, vectors, strict=True))]
    bad = [None, [None] * 16, [*vectors[0][:15], NAN], [*vectors[0][:15], INF]]
    return out + [out[5]] * 90 + [(1000 + i, v, 1, None, None, None) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _usable(rows):
    return [r for r in rows if r[1] is not None and all(e is not None and np.isfinite(e) for e in r[1])]


@pytest.mark.parametrize("kind", ["random", "flat", "equal", "zero", "whole"])
@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_leading_eigenvalues(kind, size):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(3 * size, size))
    a[:, size // 2 :] *= kind != "flat"
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    matrix = {"random": a.T @ a, "flat": a.T @ a, "equal": 3.0 * np.eye(size), "zero": np.zeros((size, size)),
              "whole": turn * rng.integers(0, 4, size) @ turn.T}[kind]
    matrix = (matrix + matrix.T) / 2
    expected = np.linalg.eigvalsh(matrix)[::-1]
    values, axes = leading(matrix, 5)
    assert np.allclose(values, expected[:5], atol=1e-12 * (1 + expected[0]))
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-11 * (1 + expected[0]))
    assert count_above(matrix, 1.5) == (expected > 1.5).sum()


def test_whitening_equals_numpy(vectors, rows):
    model = whitening.fit(vectors, components=6)
    got = whitening.whiten(vectors, model)
    assert got.columns == [*vectors.columns, "whitened_", "deviation"]
    x = np.floor(64 * np.array([r[1] for r in _usable(rows)], float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ axes[:, :-7:-1] / np.sqrt(values[:-7:-1])
    found = got.collect()
    w = np.array([r["whitened_"] for r in found])
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:-7:-1] / values.sum())
    assert np.allclose(w * np.sign((w * expected).sum(0)), expected, atol=1e-9)
    assert [int(r["deviation"]) for r in found] == ((n * x - sums) ** 2).sum(1).tolist()


def test_deviations_beyond_64_bits_are_exact():
    centred = np.array([[2**40, 3], [-(2**50), 2**50]])
    assert [int(v) for v in whitening._squares(centred).to_pylist()] == [2**80 + 9, 2**101]


def test_whitening_without_variance_or_rows(spark, vectors, none):
    same = vectors.where("vec_id = 5")
    got = whitening.whiten(same, whitening.fit(same)).collect()
    assert len(got) == 91 and all(set(r["whitened_"]) == {None} and r["deviation"] == 0 for r in got)
    assert whitening.whiten(none, whitening.fit(none)).count() == 0
    mixed = spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "embedding array<float>")
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whitening.fit(mixed)


@pytest.mark.parametrize("entries", [1, 5, 16, 200])
def test_tree_finds_the_nearest_entry_with_ties(entries):
    rng = np.random.default_rng(entries)
    book, points = rng.integers(-3, 4, (entries, 2)), rng.integers(-5, 6, (500, 2))
    squares = ((points[:, None] - book) ** 2).sum(2)
    index, square = codes.nearest(points, book, codes.grow(book))
    assert index.tolist() == squares.argmin(1).tolist() and square.tolist() == squares.min(1).tolist()


def test_codes_equal_plain_assignment(vectors, rows):
    usable = _usable(rows)
    x = np.floor(4096 * np.array([r[1] for r in usable], float)).astype(int).reshape(-1, 4, 4)
    first = defaultdict(list)
    for r, v in zip(usable, x, strict=True):
        first[r[0]].append(v.ravel().tolist())
    book = np.array([min(first[i]) for i in range(16)]).reshape(16, 4, 4).swapaxes(0, 1)

    def assign():
        squares = ((x[:, :, None] - book) ** 2).sum(3)
        return squares.argmin(2), squares.min(2).sum(1)

    for _ in range(3):
        index, _ = assign()
        for p in range(4):
            for e in set(index[:, p]):
                book[p, e] = x[index[:, p] == e, p].sum(0) // (index[:, p] == e).sum()
    index, errors = assign()
    learnt = codes.train(vectors, parts=4, rounds=3)
    got = codes.encode(vectors, learnt)
    assert learnt.tolist() == book.tolist()
    assert got.columns == [*vectors.columns, "code", "error_"]
    assert [(list(r["code"]), r["error_"]) for r in got.collect()] == list(zip(index.tolist(), errors.tolist(), strict=True))


def test_codes_of_few_and_no_vectors(vectors, none):
    few = vectors.where("vec_id < 3")
    assert codes.encode(few, codes.train(few)).agg(F.sum("error_")).first()[0] == 0
    assert codes.encode(none, codes.train(none)).count() == 0
    with pytest.raises(ValueError, match="cannot be cut"):
        codes.train(few, parts=5)


def test_embedding_tables(spark, rows, tmp_path):
    usable = _usable(rows)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    white = whitening.whitened_embeddings(spark, str(tmp_path))
    assert white.count() == 16 * len(usable)
    assert {tuple(r) for r in white.groupBy("component").count().collect()} == {(c, len(usable)) for c in range(1, 17)}
    coded = codes.coded_embeddings(spark, str(tmp_path)).collect()
    books = codes.train(spark.createDataFrame(rows, SCHEMA))
    assert Counter(r["vec_id"] for r in coded) == Counter(r[0] for r in usable)
    assert sum({r["label_error"] for r in coded}) == sum(r["error"] for r in coded)
    assert {r["codebooks_sha256"] for r in coded} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


KEYS = "doc_id long, text string, slot string, task string"


@pytest.fixture(scope="module")
def records(spark):
    texts = [None, "", "é", "word", "x" * 10_000]
    ids = [*range(6000), *[11] * 300, *[None] * 2000]
    return spark.createDataFrame([(i, texts[n % 5], "s", "t") for n, i in enumerate(ids)], KEYS).repartition(7)


def _placed(records, weights):
    key = F.col("doc_id")
    return {r[0]: r[1] for r in records.select(key, sharding.rendezvous(key, weights)).distinct().collect()}


def test_shards_follow_weights_and_move_few_records(records):
    small = _placed(records, {0: 1, 1: 2, 2: 3, 3: 0})
    assert len(small) == 6001
    share = Counter(small.values())
    assert all(abs(share[s] / 6001 - s_weight / 6) < 0.03 for s, s_weight in ((0, 1), (1, 2), (2, 3))) and not share[3]
    grown = _placed(records, {0: 1, 1: 2, 2: 3, 9: 2})
    assert {grown[k] for k in small if grown[k] != small[k]} == {9}
    heavier = _placed(records, {0: 1, 1: 4, 2: 3})
    assert {heavier[k] for k in small if heavier[k] != small[k]} == {1}
    with pytest.raises(ValueError, match="weight above 0"):
        sharding.rendezvous(F.col("doc_id"), {0: 0})


def test_slots_have_no_gaps(records):
    placed = records.withColumn("shard", sharding.rendezvous(F.col("doc_id"), sharding.even(5)))
    got = sharding.numbered(placed)
    assert got.columns == [*placed.columns, "slot_"]
    slots = defaultdict(list)
    for r in got.collect():
        slots[r["shard"]].append(r["slot_"])
    assert len(slots) == 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert got.drop("slot_").exceptAll(placed).isEmpty() and got.count() == 8300
    assert sharding.numbered(placed.limit(0)).count() == 0


def test_shard_files_hold_every_record(spark, records, tmp_path):
    sharding.write_shards(records, f"{tmp_path}/out", "doc_id", sharding.even(3))
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.drop("shard").exceptAll(records).isEmpty() and back.count() == records.count()
    assert back.where(F.col("shard") != sharding.rendezvous(F.col("doc_id"), sharding.even(3))).isEmpty()


def test_document_shards(spark, records, tmp_path):
    records.write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.sharded_documents(spark, str(tmp_path))
    assert got.where("grown_shard <> shard and grown_shard <> 8").isEmpty()
    sizes = {tuple(r) for r in got.select("size", "text_crc32").distinct().collect()}
    assert {s for s, _ in sizes} == {1, 3, 5, 10_001} and (1, 0) in sizes
