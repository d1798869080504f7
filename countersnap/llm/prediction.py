"""Score texts by prediction by partial matching (PPM) over a trie of byte contexts.

A text is a sequence of words, each coded byte by byte and closed by a blank, and an end. A
byte is predicted from up to ``ORDER`` bytes before it in the text, across blanks. Where the longest known
context has not seen it, an escape with the probability of method D leads to the next shorter
one, and the bytes that the longer context knows are excluded there. The tries hold every context
of the training texts, however rare, and so grow with them: levels of up to one byte of context
(at most 65,536 entries) reach every task, and the longer contexts are dealt to buckets by their
last two bytes, so that a bucket has all it needs to price its bytes.

Training texts may come in groups, such as languages. Each group then has a trie, and a text's
probability is the average over the tries, weighted by the groups' numbers of texts. The group
of a text that is scored is never looked at. Groups beyond the ``MOST_GROUPS`` largest share one.

Each distinct byte in its context is priced once. The most frequent ones reach every task in
one table, as do the most frequent words with their unigram scores; the others are joined, so
neither contexts nor vocabulary have to fit in one place.

Lower case means A to Z only. A null text counts as empty and has only an end. Without
training texts every byte is equally likely. Repeated rows and ids are scored one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.llm.common import fold, numbers, table, written

ORDER = 5
SHARED_ORDER = 1
BUCKET_ROWS = 20_000
MOST_GROUPS = 12
FREQUENT_WORDS = 100_000
FREQUENT_GRAMS = 1_000_000
HELD_WORDS = 500_000
SLOT_BITS = 21  # two slots for each of the frequent contexts
PIECE = 1 << 20  # bytes whose contexts are counted at a time
SCORED_PIECE = 1 << 18  # bytes that are scored at a time, with a number for every group
END = 10  # ends a text, in the place of a word's first byte
SYMBOLS = 257


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def word_counts(texts: DataFrame) -> DataFrame:
    """All distinct words of ``texts`` (text, group) with their count c in the training texts;
    the group of other texts is null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()

        def out() -> Iterator[pa.RecordBatch]:
            for trained, words in enumerate(held):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(words), pa.binary()), pa.array(map(_hash, words), pa.int64()),
                     pa.array([n * trained for n in words.values()], pa.int64())],
                    names=["word", "hash", "n"])

        for batch in batches:
            for text, group in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held[group is not None].update((text or b"").lower().split())
                if sum(map(len, held)) > HELD_WORDS:
                    yield from out()
                    held = Counter(), Counter()
        yield from out()

    found = texts.mapInArrow(count, "word binary, hash long, n long")
    return found.groupBy("word", "hash").agg(F.sum("n").alias("c"))


def contexts(texts: list[bytes | None], piece: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every byte of the texts, piece by piece: the context and the byte in one number, and
    the text's place in the list. Contexts begin with the text."""
    coded = [b" ".join([*(t or b"").lower().split(), bytes([END])]) for t in texts]
    size = np.array([len(c) for c in coded], np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    data = np.frombuffer(b"".join(coded), np.uint8)
    for low in range(0, len(data), piece):
        high, before = min(low + piece, len(data)), min(low, ORDER)
        part = data[low - before : high].astype(np.uint64)
        key = part.copy()
        for back in range(1, ORDER + 1):
            key[back:] |= part[:-back] << np.uint64(8 * back)
        for place in range(ORDER):
            at = starts[size > place] + place - low + before
            key[at[(at >= 0) & (at < len(key))]] &= np.uint64((1 << 8 * (place + 1)) - 1)
        yield key[before:], np.repeat(np.arange(len(size)), np.clip(ends, low, high) - np.clip(starts, low, high))


def gram_counts(texts: DataFrame, groups: int) -> DataFrame:
    """Each byte of ``texts`` (text, group) in its longest context: gram, times (how often it is
    there) and its count in every group's training texts, c0, c1, ...

    Bytes that no training text has are there too, to be priced.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.array([groups if g is None else g for g in batch.column(1).to_pylist()], np.int64)
            for key, text in contexts(batch.column(0).to_pylist()):
                of = group[text]
                for g in np.unique(of):
                    grams, n = np.unique(key[of == g], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.astype(np.int64)), pa.array(np.full(len(n), g)), pa.array(n.astype(np.int64))],
                        names=["gram", "group", "n"])

    found = texts.mapInArrow(count, "gram long, group long, n long")
    of = lambda g: F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0))
    return found.groupBy("gram").agg(F.sum("n").alias("times"), *[of(g).alias(f"c{g}") for g in range(groups)])


def trie(grams: np.ndarray, n: np.ndarray, shared: list[dict] | None = None, longest: int = ORDER) -> list[dict]:
    """The trie by levels: for each context length its contexts and their bytes, with counts.
    Levels that are there already (``shared``) are continued.

    ``left`` and ``kinds`` are, for a context one byte longer, the count and number of bytes
    of its parent that it does not exclude.
    """
    some = n > 0
    grams, n = grams[some].astype(np.uint64), n[some]
    levels = list(shared or [])
    for order in range(len(levels), longest + 1 if len(grams) else 0):
        keys, at = np.unique(grams & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
        counts = np.bincount(at, n)
        contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
        level = {
            "keys": keys, "counts": counts, "contexts": contexts,
            "total": np.add.reduceat(counts, first), "kinds": np.diff(np.append(first, len(keys))),
        }
        if order:
            above = levels[-1]
            short = keys & np.uint64((1 << (8 * order)) - 1)
            excluded = np.add.reduceat(above["counts"][np.searchsorted(above["keys"], short)], first)
            parent = np.searchsorted(above["contexts"], contexts & np.uint64((1 << (8 * (order - 1))) - 1))
            level["left"] = above["total"][parent] - excluded
            level["left_kinds"] = above["kinds"][parent] - level["kinds"]
        levels.append(level)
    return levels


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def place_finder(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the places of numbers in the sorted ``keys``; the last place stands
    for all that are not there. Most are found by one look into a hash table, which a binary
    search through a million keys is several times slower than."""
    table = np.full(1 << SLOT_BITS, len(keys) - 1, np.int32)
    table[_slot(keys)] = np.arange(len(keys))
    # Keys whose slot another one took, and the last key, which ends the search.
    others = np.flatnonzero(table[_slot(keys)] != np.arange(len(keys)))
    others = np.union1d(others, [len(keys) - 1])

    def find(wanted: np.ndarray) -> np.ndarray:
        at = table[_slot(wanted)].astype(np.int64)
        left = np.flatnonzero(keys[at] != wanted)
        rest = others[np.searchsorted(keys[others], wanted[left])]
        at[left] = np.where(keys[rest] == wanted[left], rest, len(keys) - 1)
        return at

    return find


def byte_scores(levels: list[dict], key: np.ndarray) -> np.ndarray:
    """log10 probability of each byte in its context."""
    grams, back = np.unique(key, return_inverse=True)
    out = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    longer = np.full(len(grams), -1)  # the context that was escaped from, one byte longer
    for order in range(len(levels) - 1, -1, -1):
        level = levels[order]
        wanted = grams[open_] & np.uint64((1 << (8 * (order + 1))) - 1)
        context = _find(level["contexts"], wanted >> np.uint64(8))
        known = context >= 0
        total, kinds = level["total"][context], level["kinds"][context].astype(float)
        if order < len(levels) - 1:
            after = levels[order + 1]
            escaped = longer >= 0
            total = np.where(escaped, after["left"][longer], total)
            kinds = np.where(escaped, after["left_kinds"][longer], kinds)
        at = _find(level["keys"], wanted)
        hit = known & (at >= 0)
        # Method D: each byte gives half of a count to the escape.
        room = np.where(kinds > 0, 2 * total, 1)
        gain = np.where(hit, 2 * level["counts"][at] - 1, np.where(kinds > 0, kinds, 1)) / room
        out[open_] += np.where(known, np.log10(gain), 0)
        longer, open_ = context[~hit], open_[~hit]
    rest = SYMBOLS - levels[0]["kinds"][longer] if levels else SYMBOLS
    out[open_] -= np.log10(np.maximum(rest, 1))
    return out[back]


def _least_count(rows: DataFrame, count: str, most: int) -> int:
    """The smallest power of two (or 0) that at most ``most`` rows reach with their count."""
    bits = F.floor(F.log2(count)).alias("bits")
    kept = 0
    for r in rows.where(F.col(count) > 0).groupBy(bits).count().orderBy(F.col("bits").desc()).collect():
        kept += r["count"]
        if kept > most:
            return 2 ** (r["bits"] + 1)
    return 0


def gram_scores(grams: DataFrame, groups: int) -> DataFrame:
    """log10 probability of each byte in its context by the trie of every group: gram, times,
    w0, w1, ..."""
    pair = F.lit((1 << 8 * (SHARED_ORDER + 1)) - 1)
    names, costs = [f"c{g}" for g in range(groups)], [f"w{g}" for g in range(groups)]
    short, *counts = numbers(
        grams.groupBy(F.col("gram").bitwiseAND(pair).alias("gram")).agg(*[F.sum(c).alias(c) for c in names])
    )
    sent = grams.sparkSession.sparkContext.broadcast([trie(short, n, longest=SHARED_ORDER) for n in counts])

    def price(bucket: pa.Table) -> pa.Table:
        gram = bucket["gram"].to_numpy()
        levels = [trie(gram, bucket[c].to_numpy(), shared) for c, shared in zip(names, sent.value, strict=True)]
        scores = [pa.array(byte_scores(x, gram.astype(np.uint64))) for x in levels]
        return pa.table([bucket["gram"], bucket["times"], *scores], ["gram", "times", *costs])

    buckets = grams.count() // BUCKET_ROWS + 1
    last = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    return grams.groupBy(F.pmod(F.xxhash64(last), F.lit(buckets)).alias("bucket")).applyInArrow(
        price, "gram long, times long, " + ", ".join(f"{w} double" for w in costs)
    )


def score(
    docs: DataFrame, training: Column, group: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score all ``docs``, learning from those where ``training`` holds.

    Columns: doc_id, trained, n_tokens (words and the end), n_known (of them, seen in
    training), train_tokens, base_score (add-half unigram) and score, both log10 probabilities.
    """
    spark = docs.sparkSession
    kind = F.coalesce(F.col(group).cast("string"), F.lit("")) if group else F.lit("")
    sizes = docs.where(training).groupBy(kind.alias("kind")).count().orderBy(F.col("count").desc(), "kind").limit(MOST_GROUPS).collect()
    n_texts = docs.where(training).count()
    names, texts = [r["kind"] for r in sizes], [r["count"] for r in sizes] or [0]
    texts[-1] += n_texts - sum(texts)
    groups = len(texts)
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names[:-1])), kind) if names[1:] else F.lit(0), F.lit(0))
    number = F.when(number > 0, number - 1).otherwise(groups - 1)
    texts_of = docs.select(F.col(text).cast("binary"), F.when(training, number.cast("long")))
    words = written(word_counts(texts_of), "words")
    total, kinds = words.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, kinds = total + n_texts, kinds + (n_texts > 0)
    costs = [f"w{g}" for g in range(groups)]
    grams = written(gram_scores(written(gram_counts(texts_of, groups), "grams"), groups), "gram-scores")
    unigram = F.log10((F.col("c") + 0.5) / F.lit(total + 0.5 * (kinds + 1)))
    priced = words.select("word", "hash", "c", unigram.alias("base"))
    head = F.col("c") >= max(1, _least_count(priced, "c", FREQUENT_WORDS))
    frequent = priced.where(head).select("word", "base").toPandas()
    known = spark.sparkContext.broadcast((frequent["word"].map(bytes).tolist(), np.append(frequent["base"].to_numpy(float), 0)))
    often = F.col("times") >= _least_count(grams, "times", FREQUENT_GRAMS)
    # Contexts of this length are exact as floating-point numbers.
    frequent_grams = numbers(grams.where(often).select("gram", *costs), np.float64)
    frequent_grams = frequent_grams[:, np.argsort(frequent_grams[0])]
    # The last row stands for all that are not in the table.
    sent = spark.sparkContext.broadcast(
        (np.append(frequent_grams[0].astype(np.uint64), np.uint64(2**64 - 1)), np.vstack([frequent_grams[1:].T, np.zeros((1, groups))]))
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, base = known.value
        keys, values = sent.value
        place, find = {w: i for i, w in enumerate(words)}, place_finder(keys)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            size, found, rare = [], [], []
            for text in texts:
                tokens = (text or b"").lower().split()
                at = np.fromiter((place.get(w, -1) for w in tokens), np.int64, len(tokens))
                size.append(len(tokens))
                found.append(base[at].sum())
                rare.append([(_hash(w), n) for w, n in Counter(tokens[i] for i in np.flatnonzero(at < 0)).items()])
            sums = np.zeros((len(texts), groups))
            missed, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for key, text in contexts(texts, SCORED_PIECE):
                at = find(key)
                first = np.flatnonzero(np.diff(text, prepend=-1))
                sums[text[first]] += np.add.reduceat(values[at], first)
                miss = at == len(keys) - 1
                missed.append(key[miss])
                owner.append(text[miss])
            offsets = np.searchsorted(np.concatenate(owner), np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size, pa.int64()),
                 *[pa.array(sums[:, g]) for g in range(groups)], pa.array(found, pa.float64()),
                 pa.array([[{"hash": h, "times": n} for h, n in r] for r in rare], _RARE),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(missed).astype(np.int64)))],
                names=["doc_id", "trained", "n", *costs, "base", "rare", "grams"])

    rows = docs.select(F.col(doc_id).cast("long"), training, F.col(text).cast("binary"))
    doubles = ", ".join(f"{w} double" for w in costs)
    schema = (f"doc_id long, trained boolean, n long, {doubles}, base double, "
              "rare array<struct<hash: long, times: long>>, grams array<long>")
    parts = written(rows.mapInArrow(add, schema).withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    rare = (
        parts.select("row", F.inline("rare")).join(priced.select("hash", "c", "base"), "hash").groupBy("row")
        .agg(F.sum(F.col("times") * F.col("base")).alias("rare_base"),
             F.sum(F.when(F.col("c") == 0, F.col("times")).otherwise(0)).alias("unseen"))
    )
    rare_grams = (
        parts.select("row", F.explode("grams").alias("gram")).join(grams, "gram").groupBy("row")
        .agg(*[F.sum(w).alias(f"rare_{w}") for w in costs])
    )
    prior = [np.log10(max(n, 1) / max(n_texts, 1)) for n in texts]
    whole = {x: F.col(x) + F.coalesce(f"rare_{x}", F.lit(0.0)) for x in [*costs, "base"]}
    each = F.array(*[whole[w] + F.lit(float(p)) for w, p in zip(costs, prior, strict=True)])
    average = F.aggregate("each", F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - F.array_max("each")))
    end_base = F.log10(F.lit((n_texts + 0.5) / (total + 0.5 * (kinds + 1))))
    return parts.drop("rare", "grams").join(rare, "row", "left").join(rare_grams, "row", "left").withColumn("each", each).select(
        "doc_id", "trained", (F.col("n") + 1).alias("n_tokens"),
        (F.col("n") + int(n_texts > 0) - F.coalesce("unseen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (whole["base"] + end_base).alias("base_score"),
        (F.array_max("each") + F.log10(average)).alias("score"),
    )


_RARE = pa.list_(pa.struct([("hash", pa.int64()), ("times", pa.int64())]))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model learnt from four of five hash folds."""
    docs = table(spark, folder, "documents")
    scored = score(docs, fold("doc_id", 5) != 1, group="lang")
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])
