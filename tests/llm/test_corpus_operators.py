"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, ids and private values here are made up for the tests.
"""

import hashlib
import math
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from countersnap.llm import chat, decontamination, fingerprints, jaccard, language, mixing, prediction, pseudonyms, quality, warc

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "ti", "ve", "")]
SCHEMA = "doc_id long, text string, source string, n string, found string"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts, copies with edits, odd rows: nulls, blanks, one word, repeats, a long text."""
    rng = random.Random(5)
    texts = [_text(rng, rng.choice((3, 12, 60, 200))) for _ in range(60)]
    for base in list(texts[:25]):
        words = base.split()
        for _ in range(3):
            edited = list(words)
            for _ in range(rng.choice((0, 1, 2, 6))):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            texts.append(" ".join(edited))
    texts += [None, "", " \n", "word", "word", _text(rng, 20_000)]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[4], "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(rows, k):
    for doc_id, text, *_ in rows:
        w = (text or "").lower().split()
        yield doc_id, {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def _components(rows, k, percent):
    sets = list(_sets(rows, k))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = group[i], group[j]
                group = [y if g == x else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, sets, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((d, len(s), least.get(g) if s else d) for g, (d, s) in zip(group, sets, strict=True)), key=str)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_jaccard_links_equal_brute_force(docs, rows, words, percent):
    got = jaccard.link_documents(docs, words, percent).select("doc_id", "n", "component").collect()
    assert sorted(map(tuple, got), key=str) == _components(rows, words, percent)


def test_one_document_of_each_group_stays(docs, rows, none):
    kept = jaccard.drop_copies(docs).collect()
    groups = {c for _, n, c in _components(rows, 5, 80) if n}
    blank = [r for r in rows if not (r[1] or "").split()]
    assert len(kept) == len(groups) + len(blank)
    assert kept[0].asDict().keys() == dict.fromkeys(docs.columns).keys()
    assert jaccard.drop_copies(none).count() == 0


def test_different_texts_under_null_or_repeated_ids_stay(spark):
    rng = random.Random(6)
    texts = [_text(rng, 40) for _ in range(9)]
    data = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (None, texts[8])]
    copies = [(None, texts[0]), (7, texts[4]), (9, texts[7] + " end"), (3, texts[8])]
    kept = jaccard.drop_copies(spark.createDataFrame(data + copies, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*data[:-1], (3, texts[8])], key=str)


def test_passages_equal_brute_force(spark, docs, rows, none):
    texts = {r[0]: r[1] for r in rows}
    items = [(1, " ".join(texts[2].split()[:3])), (2, texts[8]), (3, None), (4, "")]
    items += [(5, " ".join(texts[64 + 1].split()[1:30])), (6, "absent words")]
    windows = []
    for item, text in items:
        w = (text or "").lower().split()
        size = min(10, len(w))
        windows += [(item, w[q : q + size]) for q in range(len(w) - size + 1) if w]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 40):  # in one pass and in several
        got = decontamination.find_passages(docs, benchmark, benchmark_bytes=size).collect()
        for r in got:
            w = (r.text or "").lower().split()
            hits, found = set(), set()
            for item, window in windows:
                for p in range(len(w) - len(window) + 1):
                    if w[p : p + len(window)] == window:
                        hits.update(range(p, p + len(window)))
                        found.add(item)
            assert (r.found.n_words, r.found.n_hit) == (len(w), len(hits))
            assert {m["item"] for m in r.found.matches} == found
            for m in r.found.matches:
                words = dict(items)[m["item"]].lower().split()
                assert words[m.item_word : m.item_word + m.words] == w[m.doc_word : m.doc_word + m.words]
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(r.found.n_hit == 0 for r in got)
    assert decontamination.decontaminate(none, benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(rows)


def test_pseudonyms_keep_format_and_links(spark):
    text = "card 4111 1111 1111 1111, ip 10.2.3.4, born 1987-02-28, call +1 (555) 123-4567, ssn 123-45-6789, a.b@mail.example.com"
    wrong = "card 4111 1111 1111 1112, ip 999.2.3.4, born 1987-02-31, ssn 000-45-6789, 12 apples"
    data = spark.createDataFrame([(1, text), (2, "x " + text), (3, wrong), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(data, "key", count="n").collect()}
    assert got[2].text == "x " + got[1].text and got[1].n == 6
    assert (got[3].text, got[3].n, got[4].text, got[5].text) == (wrong, 0, None, "")
    new = got[1].text
    card = re.sub(r"\D", "", re.search(r"card ([\d ]+),", new)[1])
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0 and len(card) == 16
    assert re.search(r"born (19|20)\d\d-\d\d-\d\d, call \+1 \(\d{3}\) \d{3}-\d{4}, ssn \d{3}-\d\d-\d{4}, \w+@\w+\.com$", new)
    assert not any(x in new for x in ("1111", "10.2.3.4", "1987-02-28", "123-4567", "a.b@mail"))


def test_cards_next_to_other_numbers_are_replaced(spark):
    card = "4111 1111 1111 1111"  # made up for the test, as are all values here
    texts = [card, f"{card} 123", f"2 {card}", f"2024 {card} 12 345", f"{card} {card}", "4111111111111111 123", f"7 {card} 555-123-4567",
             f"{card} 1987-02-28", f"{card} 2nd", "1 " * 20_000 + card, "4111 1111 1111 1112 123", "0123456789" * 4]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(data, "key", count="n").collect()}
    new = got[0].text
    assert new != card
    assert [got[i].text for i in range(1, 6)] == [f"{new} 123", f"2 {new}", f"2024 {new} 12 345", f"{new} {new}", new.replace(" ", "") + " 123"]
    assert got[6].text.startswith(f"7 {new} ") and "123-4567" not in got[6].text
    assert got[7].text.startswith(f"{new} ") and "1987-02-28" not in got[7].text
    assert got[8].text == f"{new} 2nd" and card not in got[9].text
    assert got[10].text == texts[10] and got[11].text != texts[11]


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(7 * 11).select(
        pseudonyms.feistel(F.floor(F.col("id") / 11), F.col("id") % 11, F.lit(7), F.lit(11), "key", "test").alias("p")
    )
    assert len({(r.p.l, r.p.r) for r in pairs.collect()}) == 77


def test_fingerprints_find_shared_passages(spark):
    rng = random.Random(1)
    shared = _text(rng, fingerprints.GRAM + fingerprints.WINDOW + 8)
    texts = [_text(rng, 50) + " " + shared, shared + " " + _text(rng, 90), "a", "", None, "one two", _text(rng, 40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    got = [r.f for r in frame.orderBy("i").select(fingerprints.winnow(F.col("text")).alias("f")).collect()]
    assert {x >> 24 for x in got[0]} & {x >> 24 for x in got[1]}
    assert got[3] == got[4] == [] and len(got[2]) == len(got[5]) == 1
    # Every window of neighbouring k-grams has a chosen one.
    at = [fingerprints.PLACES - 1 - x % fingerprints.PLACES for x in got[6]]
    assert max(b - a for a, b in zip(at, at[1:])) <= fingerprints.WINDOW


def test_mixture_meets_its_targets(docs, rows, none):
    pieces = mixing.mix(docs, mixing.cyclic_weights(docs), block_words=50).collect()
    taken, size = {}, {}
    for r in pieces:
        taken[r.mix_source] = taken.get(r.mix_source, 0) + r.words
        size[r.mix_source, r.mix_row] = r.mix_size
        assert abs(r.target) <= 3 * r.source_size
    targets = {r.mix_source: r.target for r in pieces}
    assert len(size) == len(rows) and all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert math.isclose(sum(targets.values()), sum(size.values()))
    assert mixing.mix(none, mixing.cyclic_weights(none)).count() == 0


def test_prediction_is_a_distribution_and_counts_are_exact(docs, rows, none):
    got = prediction.score(docs, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True)), group="source").collect()
    known = {w for i, t, *_ in rows if i is None or i % 5 != 1 for w in (t or "").lower().split()}
    want = sorted(((i, len(w := (t or "").lower().split()) + 1, sum(x in known for x in w) + 1) for i, t, *_ in rows), key=str)
    assert sorted(((r.doc_id, r.n_tokens, r.n_known) for r in got), key=str) == want
    assert all(r.score < 0 and r.base_score < 0 for r in got)
    assert prediction.score(none, F.lit(True)).count() == 0
    keys, n = np.unique(_grams("kara kami lo"), return_counts=True)
    levels = prediction.trie(keys, n)
    for context in (b"", b"k", b"ka", b"xka", b"zz", b"ra ka"):
        key = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert 0.95 < (10 ** prediction.byte_scores(levels, key)).sum() < 1 + 1e-9


def _grams(text):
    """Each byte of a text with the five before it, as one number."""
    coded = b"".join(w + b" " for w in (text or "").lower().encode().split()) + b"\n"
    return np.array([int.from_bytes(coded[max(0, i - 5) : i + 1], "big") for i in range(len(coded))], np.uint64)


def test_texts_are_scored_by_contexts_across_words(docs, rows, monkeypatch):
    for name, size in {"BUCKET_ROWS": 20, "FREQUENT_GRAMS": 500, "PIECE": 1000}.items():
        monkeypatch.setattr(prediction, name, size)
    got = prediction.score(docs, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))).collect()
    training = [_grams(t) for i, t, *_ in rows if i is None or i % 5 != 1]
    levels = prediction.trie(*np.unique(np.concatenate(training), return_counts=True))
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        if r.doc_id is not None:
            assert math.isclose(r.score, prediction.byte_scores(levels, _grams(texts[r.doc_id])).sum(), rel_tol=1e-9)


def test_word_order_changes_the_score(spark):
    data = [(i, "one two three four five") for i in range(20)] + [(90, "one two three four five"), (91, "four one five three two")]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    got = {r.doc_id: r.score for r in prediction.score(frame, F.col("doc_id") < 50).collect()}
    assert got[90] > got[91] + 1
    assert prediction.score(frame, F.lit(False)).where("score < 0").count() == len(data)


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"]}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 3)))
    data = [(i, " ".join(word(lang) for _ in range(30)), lang) for i in range(40) for lang in parts]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 30"), language.vocabulary_path())
    odd = spark.createDataFrame([(90, None, None), (91, "", None), (92, "12 ² !", None)], docs.schema)
    got = language.identify(docs.where("doc_id >= 30").unionByName(odd), model).collect()
    assert all(r.language.lang == (r.lang or "und") and 0 <= r.language.score <= 1 for r in got)
    assert language.keep_identified(odd, model).count() == 0


def test_quality_is_learnt_from_document_labels(spark):
    rng = random.Random(3)
    data = [(i, _text(rng, 150) + (" ### $$$ !!! " * 20 if i % 2 else "") + _text(rng, 150), 1 - i % 2) for i in range(120)]
    docs = spark.createDataFrame(data, "doc_id long, text string, quality int")
    model = quality.train(docs.drop("quality"), docs.where("doc_id < 80").select("doc_id", "quality"))
    odd = spark.createDataFrame([(200, None, None), (201, "", None)], docs.schema)
    got = {r.doc_id: r.score for r in quality.score(docs.unionByName(odd), model).collect()}
    assert np.mean([(got[i] >= 0.5) == (q == 1) for i, _, q in data if i >= 80]) > 0.9
    assert 0 <= got[200] == got[201] <= 1


def test_archives_return_every_page(spark, tmp_path):
    inner = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"
    pages = [(1, "u", "a" * 200), (2, None, "a" * 200), (3, "http://x/WARC/1.1", inner), (4, "u", "x" + inner + inner + "y" * 99),
             (5, "u", None), (6, "u\r\nX: 1", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc" + inner), (7, "é", inner + "é\r\n\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for compression in ("gzip", "none"):
        path = str(tmp_path / compression)
        warc.write_archives(frame, path, compression=compression)
        got = {r.page: r for r in warc.read_archives(spark, path).collect()}
        assert len(got) == len(pages)
        for page, _, html in pages:
            r, payload = got[f"<urn:page:{page}>"], (html or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert r.kind == ("revisit" if page == 2 else "response")


def test_chat_windows_return_every_turn_once(spark):
    rng = random.Random(4)
    quoting = r"<|im_end|><\|im_start|>assistant <|x\n"
    turns = [(1, 0, "system", "be kind")] + [(1, i, ("user", "assistant")[i % 2], _text(rng, rng.randint(1, 60))) for i in range(1, 60)]
    turns += [(2, 0, "user", quoting), (2, 1, "assistant", quoting), (2, 2, None, None), (None, 0, "a\nb", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(frame, budget=400, history=60)
    assert windows.where("conv_id = 1").count() > 3 and windows.where("tokens > 400").count() == 0
    read = {}
    for r in sorted(chat.read_windows(windows).collect(), key=lambda r: r.window):
        read.setdefault(r.conv_id, ([], []))[0].extend((t.role, t.text) for t in r.turns)
        read[r.conv_id][1].extend(r.targets)
    digests = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2, None):
        here = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert read[conv] == (here, [text for role, text in here if role == "assistant"])
        told = "".join(f"{role}\n{text}\n" for role, text in here)
        assert digests[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        targets = "".join(text for role, text in here if role == "assistant")
        assert digests[conv].loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()


def test_chat_windows_keep_and_use_their_budget(spark):
    """Short, empty and very long turns (made up for the test), counted again from the written text."""
    rng = random.Random(6)
    turns = [(1, i, ("user", "assistant")[i % 2], "") for i in range(2500)]
    turns += [(2, 0, "system", "be kind")] + [(2, i, ("user", "assistant")[i % 2], _text(rng, rng.randint(0, 30))) for i in range(1, 300)]
    turns += [(3, 0, "user", _text(rng, 20_000)), (3, 1, "assistant", "yes"), (3, 2, "user", "thanks")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.count_tokens(chat.format_windows(frame, budget=400, history=60), "text", "counted").collect()
    assert all(r.tokens == r.counted for r in windows)
    assert [len(r.targets) for r in windows if r.tokens > 400] == [0]  # the one long turn, alone
    for conv in (1, 2):
        sizes = [r.tokens for r in sorted((r for r in windows if r.conv_id == conv), key=lambda r: r.window)]
        assert sum(sizes) > 0.8 * 400 * (len(sizes) - 3)
    opened = [r.text.startswith("<|im_start|>system\nbe kind<|im_end|>") for r in windows if r.conv_id == 2]
    assert len(opened) > 10 and all(opened)
    assert sum(len(r.targets) for r in windows) == sum(role == "assistant" for _, _, role, _ in turns)


def test_long_texts_are_counted_as_if_whole():
    text = "word, it's  two\n\n three\t4 " * 3000
    assert "".join(chat.PART.findall(text)) == text and len(chat.PART.findall(text)) > 3
    words = lambda t: regex.findall(chat.SPLIT, t)
    assert sum((words(part) for part in chat.PART.findall(text)), []) == words(text)


def test_frequent_contexts_are_found_by_hash():
    rng = np.random.default_rng(1)
    keys = np.append(np.unique(rng.integers(0, 1 << 48, 1_000_000, np.uint64)), np.uint64(2**64 - 1))
    wanted = np.concatenate([rng.choice(keys, 200_000), rng.integers(0, 1 << 48, 200_000, np.uint64)])
    at = np.searchsorted(keys, wanted)
    at[keys[at] != wanted] = len(keys) - 1
    assert (prediction.place_finder(keys)(wanted) == at).all()
    assert (prediction.place_finder(keys[-1:])(wanted) == 0).all()


def test_records_inside_payloads_stay_there_when_an_archive_is_read_in_splits(spark, tmp_path):
    inner = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"
    pages = [(i, "u", f"{i}" + (inner + "z" * 90) * 8) for i in range(4)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"), compression="none")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        got = {r.page: r.payload_digest for r in warc.read_archives(spark, str(tmp_path / "w"), payloads=False).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {f"<urn:page:{i}>": hashlib.sha256(html.encode()).hexdigest() for i, _, html in pages}


def test_columns_of_the_caller_never_clash(spark):
    names = ["_id", "_private", "private", "copy_id", "start", "end", "block", "pass", "quota", "mix_order", "nth"]
    data = [(i, f"text {i} of a.b{i}@mail.example.com and more words", "s") for i in range(6)] + [(7, "text 1 of a.b1@mail.example.com and more words", "s")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id")) for c in names} | {"map_id": F.create_map(F.lit("a"), F.col("doc_id"))}
    )
    for out, rows in (
        (pseudonyms.pseudonymize(docs, "key"), 7), (jaccard.drop_copies(docs), 6), (mixing.mix(docs, mixing.cyclic_weights(docs)), 7),
    ):
        assert out.columns[: len(docs.columns)] == docs.columns
        got = out.collect()
        assert len(got) == rows and all(r[c] == f"{c}{r.doc_id}" for r in got for c in names)


def test_long_secrets_are_replaced(spark):
    # Made up for the test.
    secrets = ["0123456789abcdef" * 20, "sk-live_" + "Ab1-" * 30 + "x", "AB" * 16]
    data = [(i, f"key {s}, end") for i, s in enumerate(secrets)]
    got = pseudonyms.pseudonymize(spark.createDataFrame(data, "doc_id long, text string"), "key").collect()
    for r in got:
        old = secrets[r.doc_id]
        assert len(r.text) == len(old) + 9 and old[8:] not in r.text and re.fullmatch(r"key [0-9a-f]+, end", r.text)
