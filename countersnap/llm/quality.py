"""Score the quality of documents by attention over their passages.

Every text is cut into passages of equal length. A passage is encoded from its characters
(how often each byte, and each pair of kinds of characters, occurs). Labels exist only for
whole documents: a gated attention network learns which passages matter for the label, and the
weighted sum of the passages' encodings is scored. Long texts are read whole.

A null text counts as empty; an empty text is one empty passage and gets a score as well.
Without labelled rows all scores are 0.5. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.llm.common import fold, table

PASSAGE_BYTES = 512
UNITS = 24
# Labelled documents to learn from, for each label; the sample is drawn by hashed id.
DOCS_PER_LABEL = 2000
STEPS = 600
BATCH = 128

# Kinds of bytes: other, lower-case, upper-case, digit, blank, line end, mark, beyond ASCII.
_KIND = np.array([
    1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b == 32
    else 5 if b in (10, 13) else 7 if b >= 128 else 6 if b > 32 else 0 for b in range(256)
], np.int64)
FEATURES = 256 + 64


def encode(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the first passage of each text."""
    raws = [t or b"" for t in texts]
    counts = np.array([max(1, -(-len(r) // PASSAGE_BYTES)) for r in raws])
    first = np.cumsum(counts) - counts
    sizes = np.array([len(r) for r in raws])
    data = np.frombuffer(b"".join(raws), np.uint8).astype(np.int64)
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + (np.arange(len(data)) - begins) // PASSAGE_BYTES
    total = int(counts.sum())
    singles = np.bincount(passage * 256 + data, minlength=total * 256).reshape(total, 256)
    kinds = _KIND[data]
    pairs = np.bincount(
        passage[1:] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=total * 64
    ).reshape(total, 64)
    x = np.concatenate([singles, pairs], 1).astype(np.float32)
    return np.sqrt(x / np.maximum(singles.sum(1, keepdims=True), 1)), first


def _network(w: dict, x: np.ndarray, first: np.ndarray) -> dict:
    """The forward pass: encodings h, attention a, document vectors z and scores y."""
    counts = np.diff(np.append(first, len(x)))
    h = np.tanh(x @ w["encode"] + w["shift"])
    t, s = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * s) @ w["attend"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), counts))
    a = e / np.repeat(np.add.reduceat(e, first), counts)
    z = np.add.reduceat(a[:, None] * h, first)
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "y": 1 / (1 + np.exp(-(z @ w["out"] + w["bias"]))), "counts": counts}


def _gradient(w: dict, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict:
    f = _network(w, x, first)
    d = (f["y"] - label) / len(label)
    dz = np.repeat(d[:, None] * w["out"], f["counts"], 0)
    da = (dz * f["h"]).sum(1)
    de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), f["counts"]))
    dt = de[:, None] * w["attend"] * f["s"] * (1 - f["t"] ** 2)
    ds = de[:, None] * w["attend"] * f["t"] * f["s"] * (1 - f["s"])
    dh = (f["a"][:, None] * dz + dt @ w["content"].T + ds @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ dh, "shift": dh.sum(0), "content": f["h"].T @ dt, "gate": f["h"].T @ ds,
        "attend": (f["t"] * f["s"]).T @ de, "out": f["z"].T @ d, "bias": d.sum(keepdims=True),
    }


def learn(bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> dict:
    """Fit the network to documents (arrays of passage features) by Adam, classes in balance."""
    rng = np.random.default_rng(7)
    shape = {"encode": (FEATURES, UNITS), "shift": (UNITS,), "content": (UNITS, UNITS), "gate": (UNITS, UNITS),
             "attend": (UNITS,), "out": (UNITS,), "bias": (1,)}
    w = {k: (rng.normal(0, 0.3 if k != "encode" else 1.0, s)).astype(np.float32) for k, s in shape.items()}
    w["bias"][:] = w["shift"][:] = 0
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    sides = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, sides)):
        return w | {"out": w["out"] * 0}
    for step in range(1, steps + 1):
        some = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
        counts = np.array([len(bags[i]) for i in some])
        g = _gradient(w, np.concatenate([bags[i] for i in some]), np.cumsum(counts) - counts, labels[some])
        rate = 0.01 * (1 - step / (steps + 1))
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7) - rate * 1e-3 * w[k]
    return w


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
    docs_per_label: int = DOCS_PER_LABEL,
) -> dict:
    """Learn from the documents that ``labels`` (one row per document) marks 0 or 1.

    At most about ``docs_per_label`` documents of each label are used, drawn by hashed id.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_label"))
    sizes = {r[0]: r[1] for r in marks.groupBy("_label").count().collect()}
    share = F.when(F.col("_label") == 1, docs_per_label / sizes.get(1, 1)).otherwise(docs_per_label / sizes.get(0, 1))
    drawn = F.broadcast(marks.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003))
    rows = docs.join(drawn, F.col(doc_id) == F.col("_id")).select(
        F.col("_label").cast("long").alias("label"), F.col(text).cast("binary").alias("text")
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in range(batch.num_rows):
                x, _ = encode([batch.column(1)[text].as_py()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(text, 1), pa.array([x.astype(np.float16).tobytes()])], names=["label", "x"])

    found = rows.mapInArrow(passages, "label long, x binary").collect()
    bags = [np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found]
    return learn(bags, np.array([r["label"] for r in found], np.float32))


def score(docs: DataFrame, model: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher for better text) of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                x, first = encode(part.column(1).to_pylist())
                y = _network(sent.value, x, first)["y"].astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(y)], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary")).mapInArrow(
        read, "doc_id long, score double"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two of three hash folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = train(docs, table(spark, folder, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
