"""Predict the language of texts from unigram probabilities of subword pieces.

The pieces come from the fixed vocabulary of a public tokenizer. Each language has a
probability for every piece, learnt by expectation maximisation. A word has many ways to be
cut into pieces; a forward pass sums the probability of all of them, so that no single
segmentation is preferred. A text's probability is the product over its words.

Null texts and texts without a letter are ``und`` with score 0. Rows without a language label
are never learnt from. With no labelled rows at all every text is ``und``. Ties go to the
language that sorts first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.llm.common import fold, free_name, table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
# Labelled documents to learn from, for each language; the sample is drawn by hashed id.
DOCS_PER_LANGUAGE = 400
ROUNDS = 3
LONGEST_PIECE = 12
# Longer words are cut for scoring, so that probabilities stay within range.
LONGEST_WORD = 40
CACHED_WORDS = 400_000

_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x100000001B3)


def read_pieces(path: str) -> list[bytes]:
    """The vocabulary's pieces in file order (base64 text and a rank on each line)."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return [p for p in pieces if len(p) <= LONGEST_PIECE]


def _hash(piece: bytes) -> int:
    value = 0
    for b in piece:
        value = (value * int(_BASE) + b + 1) % (1 << 64)
    return value


def piece_index(pieces: list[bytes]) -> np.ndarray:
    """Sorted hashes of the pieces; a piece's number is its place here."""
    return np.unique(np.array([_hash(p) for p in pieces], np.uint64))


def _lattice(words: list[bytes], index: np.ndarray) -> tuple[np.ndarray, list, int]:
    """Lengths of the words, and for each end and length the piece numbers (or the number
    after the last piece, where none fits)."""
    size = np.array([len(w) for w in words])
    width = int(size.max())
    text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    prefix = np.zeros((width + 1, len(words)), np.uint64)
    power = np.array([pow(int(_BASE), i, 1 << 64) for i in range(width + 1)], np.uint64)
    for i in range(width):
        prefix[i + 1] = prefix[i] * _BASE + text[:, i].astype(np.uint64) + np.uint64(1)
    edges = []
    for end in range(1, width + 1):
        for n in range(1, min(end, LONGEST_PIECE) + 1):
            value = prefix[end] - prefix[end - n] * power[n]
            at = np.minimum(np.searchsorted(index, value), len(index) - 1)
            edges.append((end, n, np.where((index[at] == value) & (size >= end), at, len(index))))
    return size, edges, width


def _forward(size, edges, width, p: np.ndarray) -> np.ndarray:
    alpha = np.zeros((width + 1, len(size), p.shape[1]))
    alpha[0] = 1
    for end, n, piece in edges:
        alpha[end] += alpha[end - n] * p[piece]
    return alpha


def word_scores(words: list[bytes], index: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    out = np.empty((len(words), p.shape[1]))
    order = np.argsort([len(w) for w in words], kind="stable")
    for at in range(0, len(order), 8192):
        some = order[at : at + 8192]
        size, edges, width = _lattice([words[i] for i in some], index)
        alpha = _forward(size, edges, width, p)
        out[some] = np.log(np.maximum(alpha[size, np.arange(len(size))], 1e-300))
    return out


def learn(words: list[bytes], counts: np.ndarray, index: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities (pieces x languages) from word counts (words x languages)."""
    pieces, languages = len(index), counts.shape[1]
    p = np.full((pieces + 1, languages), 1 / pieces)
    p[pieces] = 0
    order = np.argsort([len(w) for w in words], kind="stable")
    for _ in range(rounds):
        expected = np.zeros((pieces + 1, languages))
        for at in range(0, len(order), 4096):
            some = order[at : at + 4096]
            size, edges, width = _lattice([words[i] for i in some], index)
            alpha = _forward(size, edges, width, p)
            beta = np.zeros_like(alpha)
            rows = np.arange(len(size))
            beta[size, rows] = counts[some] / np.maximum(alpha[size, rows], 1e-300)
            for end, n, piece in reversed(edges):
                onward = beta[end] * p[piece]
                used = alpha[end - n] * onward
                beta[end - n] += onward
                for k in range(languages):
                    expected[:, k] += np.bincount(piece, used[:, k], pieces + 1)
        expected[pieces] = 0
        # Unseen pieces fall back on all languages together, then on equal shares.
        shared = expected.sum(1, keepdims=True)
        shared = (shared + 0.01) / (shared.sum() + 0.01 * pieces)
        p = (expected + 20 * shared) / (expected.sum(0) + 20)
        p[pieces] = 0
    return p


def cut_word(word: str) -> list[bytes]:
    raw = b" " + word.lower().encode()
    return [raw[i : i + LONGEST_WORD] for i in range(0, len(raw), LONGEST_WORD)]


def train(
    docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> dict:
    """Learn from the rows of ``docs`` that have a language.

    At most about ``docs_per_language`` documents of each language are used, drawn by the hash
    of their ids.
    """
    labelled = docs.where(F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    index = piece_index(read_pieces(vocabulary))
    if not languages:
        return {"languages": [], "index": index, "p": np.zeros((len(index) + 1, 0))}
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, docs_per_language / n)]), F.col(lang)
    )
    drawn = labelled.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_003)) < share * 1_000_003)
    rows = (
        drawn.select(lang, F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))))
        .groupBy("col", lang).count().toPandas()
    )
    numbers: dict[bytes, int] = {}
    at, k, n = [], [], []
    for word, language, count in rows.itertuples(index=False):
        for part in cut_word(word):
            at.append(numbers.setdefault(part, len(numbers)))
            k.append(languages.index(language))
            n.append(count)
    counts = np.zeros((len(numbers), len(languages)))
    np.add.at(counts, (at, k), n)
    return {"languages": languages, "index": index, "p": learn(list(numbers), counts, index)}


def identify(docs: DataFrame, model: dict, out: str = "language", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``out`` of the likeliest language and its probability
    among the learnt ones. An existing column ``out`` is replaced."""
    docs = docs.drop(out)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at, names = docs.columns.index(text), [*docs.columns, out]
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, index, p = sent.value["languages"], sent.value["index"], sent.value["p"]
        places: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [_LETTERS.findall(t) if t and languages else [] for t in part.column(at).to_pylist()]
                if len(places) > CACHED_WORDS:
                    places, scores = {}, scores[:0]
                new = list({w for words in found for w in words if w not in places})
                if new:
                    cut = [cut_word(w) for w in new]
                    each = word_scores([x for parts in cut for x in parts], index, p)
                    each = np.add.reduceat(each, np.cumsum([0] + [len(x) for x in cut[:-1]]))
                    places.update(zip(new, range(len(places), len(places) + len(new)), strict=True))
                    scores = np.concatenate([scores, each])
                best, sure = [], []
                for words in found:
                    if not any(c.isalpha() for w in words for c in w):
                        best.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    total = scores[np.fromiter(map(places.__getitem__, words), np.int64, len(words))].sum(0)
                    top = int(total.argmax())
                    best.append(languages[top])
                    sure.append(float(1 / np.exp(total - total[top]).sum()))
                column = pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(sure, pa.float64())], fields=list(kind))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=names)

    schema = docs.select("*", F.lit(None).cast("struct<lang: string, score: double>").alias(out)).schema
    return docs.mapInArrow(read, schema)


def keep_identified(docs: DataFrame, model: dict, least: float = 0.5, text: str = "text") -> DataFrame:
    """The documents whose language is told with at least the probability ``least``."""
    out = free_name(docs, "language")
    return identify(docs, model, out, text).where(F.col(out)["score"] >= least).drop(out)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three of four hash folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = train(docs.where(~held_out), vocabulary_path())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
