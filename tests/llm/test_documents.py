"""Operators over documents, each against a plain version on made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash

from burst.llm import bpe, decontaminate, language, near_duplicates, quality, queries, toxicity
from burst.llm.byte_windows import PAD, window_blocks

SCHEMA = "doc_id long, text string, lang string, score string"  # ``score`` clashes with a result's name


def _words(rng: random.Random, n: int, stems: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(stems, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(k, _words(rng, rng.randint(1, 60)), "xx", "kept") for k in range(60)]
    rows += [(100 + k, rows[k % 3][1], None, None) for k in range(9)]
    long = _words(rng, 40_000)
    rows += [(200, None, None, None), (201, "", "xx", None), (202, " \n", "xx", None), (None, rows[5][1], "xx", None), (203, long, "xx", None), (204, long + " end", "xx", None), (7, rows[7][1], "xx", "kept"), (205, "été 漢字 !!", "xx", None)]
    return spark.createDataFrame(rows, SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(len(words) - 2, min(len(words), 1)))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    prints = {r.text: _fingerprint(r.text) for r in rows}
    group = {p: p for p in prints.values()}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2:
                old, new = group[a], group[b]
                group = {k: new if v == old else v for k, v in group.items()}
    lowest = {}
    for r in rows:
        if r.doc_id is not None:
            key = group[prints[r.text]]
            lowest[key] = min(r.doc_id, lowest.get(key, r.doc_id))
    want = sorted((r.doc_id or -1, f"{prints[r.text]:016x}", lowest[group[prints[r.text]]]) for r in rows)
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in near_duplicates.document_near_duplicates(docs).collect()) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(lowest.values()))


def test_rare_and_very_common_texts_keep_all_rows(spark):
    rows = [(k, f"alpha{k} beta{k * 7} gamma{k * 31}" if k % 3 else "one text that a third of all rows repeat") for k in range(2400)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(2400))
    assert {r.component_id for r in found if r.doc_id % 3 == 0} == {0}
    assert sum(r.component_id == r.doc_id for r in found) > 1500


def test_tree_finds_all_codes_within_the_radius():
    rng = random.Random(1)
    codes = {rng.getrandbits(12) for _ in range(500)}
    tree = near_duplicates.BKTree()
    for code in codes:
        tree.add(code)
    for code in list(codes)[:50]:
        assert sorted(tree.within(code, 2)) == sorted(c for c in codes if (c ^ code).bit_count() <= 2)


def test_benchmark_hits_match_window_search(spark, docs):
    texts = [r.text for r in docs.collect() if r.text]
    items = [("a", " ".join(texts[0].split()[:14])), ("b", texts[10]), ("c", "Été 漢字"), ("d", None), ("e", " "), (None, texts[12]), ("a", texts[3]), ("f", " ".join(texts[-4].split()[500:530]))]
    got = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    windows = [(item, words[k : k + 10]) for item, text in items for words in [decontaminate.words_of(text)] if words for k in range(max(len(words) - 9, 1))]
    for r in got:
        words = decontaminate.words_of(r.text)
        joined, hit, found = b" " + b" ".join(words) + b" ", set(), set()
        for item, window in windows:
            if b" " + b" ".join(window) + b" " in joined:
                found.add(item)
                hit |= {k + j for k in range(len(words)) if words[k : k + len(window)] == window for j in range(len(window))}
        names = sorted(found - {None})
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(names))
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest() and r.contaminated == bool(hit)


def test_benchmark_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! after it all there are still more than enough other words to keep the rest", 0), (2, item, 0), (3, None, 0), (4, "clean", 5)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in decontaminate.remove_benchmark_passages(docs, spark.createDataFrame([("x", item)], "item_id string, text string")).collect()}
    rest = "Before, ! after it all there are still more than enough other words to keep the rest"
    assert got == {1: (rest, len(rest)), 3: (None, None), 4: ("clean", 5)}
    assert decontaminate.benchmark_hits(docs, docs.limit(0).select("doc_id", "text").toDF("item_id", "text")).where("contaminated").count() == 0


def test_tokens_equal_those_of_the_whole_text(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        encoding = bpe.load_encoding(file.read())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect():
        assert r.ids == encoding.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded).decode() == texts[r.doc_id]
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(["a", "bc", " ", "  ", "\n", "'", "l", "'re", "r", "12", "é", "!!", " \t", "漢"], k=200))
        assert bpe.encode_text(encoding, text, rng.randint(8, 60), 8).tolist() == encoding.encode_ordinary(text)


def test_windows_hold_every_byte_once():
    import pyarrow as pa

    texts = ["", "abc", None, "é" * 100, "x" * 64]
    seen = [b""] * len(texts)
    for owner, codes in window_blocks(pa.array(texts).slice(0), 64, 64, 3):
        for k, row in zip(owner, codes):
            seen[k] += bytes(row[row != PAD].astype(np.uint8))
    assert seen == [(t or "").encode() for t in texts]


def test_language_network_gradients():
    rng = np.random.default_rng(0)
    model = language.fit_network(rng.integers(0, 256, (8, 12)).astype(np.int16), rng.integers(0, 3, 8), ["a", "b", "c"], passes=1)
    model.params = {k: v.astype(float) for k, v in model.params.items()}
    codes, target = rng.integers(0, 256, (12, 5)), np.array([0, 1, 2, 0, 1])
    codes[9:, 0] = PAD
    for name, grad in model.gradients(codes, target)[1].items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        value, losses = model.params[name][at], []
        for step in (1e-3, -1e-3):
            model.params[name][at] = value + step
            losses.append(model.gradients(codes, target)[0])
        model.params[name][at] = value
        assert grad[at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=1e-4)


def test_learned_judgements_on_held_out_documents(spark):
    """Two made-up languages; bad texts are full of signs, toxic ones hold a made-up insult."""
    rng = random.Random(5)
    rows = []
    for k in range(600):
        bad, toxic, lang = rng.random() < 0.3, rng.random() < 0.3, rng.choice(["one", "two"])
        words = _words(rng, rng.randint(30, 60), "abcdefgh" if lang == "one" else "mnopqrst").split()
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "zugzug")
        rows.append((k, (" ### " if bad else " ").join(words), lang, int(not bad), int(toxic)))
    rows += [(1000, None, None, None, None), (1001, "", "one", None, None), (1002, "12 !", "one", None, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    truth = {r.doc_id: r for r in data.collect()}
    languages = language.document_languages(data).collect()
    assert {r.doc_id for r in languages if r.lang_pred == "und"} == {1000, 1001, 1002}
    for got, right in (
        (languages, lambda r: r.lang_pred == truth[r.doc_id].lang),
        (quality.document_quality(data, data).collect(), lambda r: r.predicted == truth[r.doc_id].quality),
        (toxicity.document_toxicity(data, data).collect(), lambda r: r.predicted == truth[r.doc_id].toxic),
    ):
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        held_out = [right(r) for r in got if r.held_out and r.doc_id < 1000]
        assert sum(held_out) > 0.95 * len(held_out) > 50


def test_toxic_words_weigh_the_same_in_a_larger_corpus(spark):
    """Texts of random letters, some with a made-up insult; only the first 200 have labels."""
    rng = random.Random(6)
    texts = [(k, _words(rng, 40) + " zugzug" * (k % 4 == 0) + " " + _words(rng, 10)) for k in range(8000)]
    data = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    small, large = (toxicity.fit_toxicity_model(docs, labels).weight(b"zugzug") for docs in (data.where("doc_id < 200"), data))
    assert large == pytest.approx(small, rel=0.1) and small > 1


def test_judgements_without_anything_to_learn_from(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.document_quality(docs, nothing).collect()} == {0.5}
    assert {round(r.score, 6) for r in toxicity.document_toxicity(docs, nothing).collect()} == {0.5}
    empty = docs.limit(0)
    assert language.document_languages(empty).count() == near_duplicates.document_near_duplicates(empty).count() == 0


def test_tokens_and_benchmark_hits_of_no_documents(spark, docs):
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert bpe.document_tokens(docs.limit(0), queries.ranks_file()).count() == decontaminate.benchmark_hits(docs.limit(0), items).count() == 0


def test_maximal_segments_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        values = [rng.choice([-1.0, -1.0, 1.5, 2.5, 0.7]) for _ in range(rng.randint(1, 14))]
        want, todo = [], [(0, len(values))]
        while todo:
            a, b = todo.pop()
            best = max(((sum(values[i : j + 1]), i - j, i, j) for i in range(a, b) for j in range(i, b)), default=(0,))
            if best[0] > 0:
                want.append((best[2], best[3], round(best[0], 6)))
                todo += [(a, best[2]), (best[3] + 1, b)]
        got = toxicity.maximal_segments([(k, v) for k, v in enumerate(values) if v > 0], 1.0)
        assert [s for _, _, s in sorted(want)] == pytest.approx([s for _, _, s in got])
