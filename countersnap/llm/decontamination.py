"""Find benchmark passages in training documents with suffix arrays over document shards.

The words of a shard of documents become one array of numbers (0 for words that no benchmark
item has). The suffixes that could hold a whole window are sorted, and each test suffix is
located in them by binary search. Neighbouring hits on one diagonal join into the longest
verbatim matches, which keep their places in the item and in the document.

A window is ``window`` consecutive words of an item; an item with fewer words is one window.
Words are runs of digits, letters a to z (A to Z count as lower case) and characters beyond
ASCII. Null or empty texts have no words, match nothing and are kept; null item ids are
reported as null; repeated rows are treated one by one; empty tables give no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from countersnap.llm.common import blocks_of, free_name, table

WINDOW = 10
SHARD_BYTES = 4 << 20
# Benchmark text that one pass over the documents searches for; more text takes more passes.
BENCHMARK_BYTES = 64 << 20

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_MATCH = pa.struct(
    [("item", pa.int64()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("words", pa.int64())]
)
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(_MATCH))])
FOUND = from_arrow_type(_FOUND)


def words_of(text: str | bytes | None) -> list[bytes]:
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(_TO_WORDS).split()


def test_suffixes(items: list[tuple[int, str | None]], window: int) -> dict:
    """All windows of a block of benchmark items, as keys that sort like their words."""
    vocabulary: dict[bytes, int] = {}
    keys, owner, place, length = [], [], [], []
    for item, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        size = min(window, len(ids))
        for q in range(len(ids) - size + 1 if ids else 0):
            keys.append(ids[q : q + size] + [0] * (window - size))
            owner.append(item)
            place.append(q)
            length.append(size)
    owner, place, length = (np.array(x, np.int64) for x in (owner, place, length))
    low = np.array(keys, ">u4").reshape(-1, window)
    high = np.where(np.arange(window) < length[:, None], low, 0xFFFFFFFF).astype(">u4")
    return {
        "vocabulary": vocabulary, "window": window, "low": _keys(low), "high": _keys(high),
        "owner": owner, "place": place, "length": length,
    }


def longest_matches(ids: np.ndarray, tests: dict) -> tuple[np.ndarray, ...]:
    """(item, item word, position in ids, words) of the longest matches in ``ids``."""
    none = (np.zeros(0, np.int64),) * 4
    if not len(tests["length"]) or not len(ids):
        return none
    window, low, high = tests["window"], tests["low"], tests["high"]
    stops = np.append(np.flatnonzero(ids == 0), len(ids))
    runs = np.diff(stops, prepend=-1)
    ahead = np.repeat(stops, runs)[: len(ids)] - np.arange(len(ids))
    suffixes = np.flatnonzero(ahead >= tests["length"].min())
    if not len(suffixes):
        return none
    padded = np.append(ids, np.zeros(window, ids.dtype)).astype(">u4")
    keys = _keys(np.lib.stride_tricks.sliding_window_view(padded, window)[suffixes])
    order = np.argsort(keys, kind="stable")
    array, keys = suffixes[order], keys[order]
    first = np.searchsorted(keys, low, "left")
    count = np.searchsorted(keys, high, "right") - first
    test = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(test)) - np.repeat(np.cumsum(count) - count, count)
    p, q, item = array[first[test] + nth], tests["place"][test], tests["owner"][test]
    order = np.lexsort((p, p - q, item))
    p, q, item, size = p[order], q[order], item[order], tests["length"][test][order]
    new = np.ones(len(p), bool)
    new[1:] = (item[1:] != item[:-1]) | (np.diff(p - q) != 0) | (np.diff(p) != 1)
    starts = np.flatnonzero(new)
    run = np.diff(np.append(starts, len(p)))
    return item[starts], q[starts], p[starts], size[starts] + run - 1


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(rows)
    return rows.view(f"S{4 * rows.shape[1]}").reshape(-1)


def _shards(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most SHARD_BYTES of text, or one document."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SHARD_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def _search(shard: pa.RecordBatch, text: int, earlier: int | None, tests: dict) -> pa.Array:
    known = tests["vocabulary"].get
    ids, starts, at = [], [], 0
    for raw in shard.column(text).cast(pa.binary()).to_pylist():
        words = words_of(raw)
        starts.append(at)
        ids.append(np.fromiter((known(w, 0) for w in words), np.int64, len(words)))
        ids.append(np.zeros(1, np.int64))
        at += len(words) + 1
    ids, starts = np.concatenate(ids), np.array(starts)
    ends = np.append(starts[1:], at) - 1
    item, q, p, size = longest_matches(ids, tests)
    doc = np.searchsorted(starts, p, "right") - 1
    if earlier is not None:
        before = shard.column(earlier).field("matches")
        old = before.flatten()
        old_doc = np.repeat(np.arange(len(before)), pc.list_value_length(before).to_numpy(False))
        item, q, size = (
            np.concatenate([old.field(n).to_numpy(False).astype(np.int64), new])
            for n, new in (("item", item), ("item_word", q), ("words", size))
        )
        p = np.concatenate([old.field("doc_word").to_numpy(False) + starts[old_doc], p])
        doc = np.concatenate([old_doc, doc])
    cover = np.zeros(at + 1, np.int64)
    np.add.at(cover, p, 1)
    np.add.at(cover, p + size, -1)
    hits = np.append(0, np.cumsum(np.cumsum(cover) > 0))
    order = np.lexsort((item, p, doc))
    found = pa.StructArray.from_arrays(
        [pa.array(x[order]) for x in (item, q, p - starts[doc], size)], fields=list(_MATCH)
    )
    offsets = np.searchsorted(doc[order], np.arange(len(starts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(ends - starts), pa.array(hits[ends] - hits[starts]),
         pa.ListArray.from_arrays(pa.array(offsets), found)],
        fields=list(_FOUND),
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    out: str = "found",
    window: int = WINDOW,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """``docs`` with a column ``out``: its words, the words inside any occurrence of a window,
    and the longest verbatim matches. An existing column ``out`` is replaced.

    The benchmark is read in blocks of at most ``benchmark_bytes`` of text, each sent to the
    executors for one pass. Passes follow each other without a shuffle.
    """
    spark = docs.sparkSession
    docs = docs.drop(out)
    rows = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).toLocalIterator()
    blocks = blocks_of(rows, lambda r: len(r[1] or ""), benchmark_bytes)
    at, earlier = docs.columns.index(text), None
    schema = T.StructType([*docs.schema.fields, T.StructField(out, FOUND)])
    for block in [next(blocks, [])]:
        docs = _pass(spark, docs, block, window, at, earlier, schema)
    for block in blocks:
        docs = _pass(spark, docs, block, window, at, len(schema) - 1, schema)
    return docs


def _pass(spark, docs, block, window, text, earlier, schema) -> DataFrame:
    nameless = -(1 << 63)
    tests = spark.sparkContext.broadcast(
        test_suffixes([(nameless if i is None else i, t) for i, t in block], window)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in _shards(batch, text):
                found = _search(shard, text, earlier, tests.value)
                columns = shard.columns if earlier is None else shard.columns[:-1]
                yield pa.RecordBatch.from_arrays([*columns, found], names=schema.names)

    return docs.mapInArrow(search, schema)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without a benchmark passage, with their columns unchanged."""
    found = free_name(docs, "found")
    clean = find_passages(docs, benchmark, out=found, **options)
    return clean.where(F.col(found)["n_hit"] == 0).drop(found)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform(F.array_distinct("found.matches.item"), lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
