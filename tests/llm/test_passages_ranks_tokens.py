"""Repeated passages, ranked search and token alignment, each against a plain version on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from burst.llm import alignment, lexical_search, repeated_passages

SCHEMA = "doc_id long, text string, n_words string, score string"  # the last two clash with results' names


@pytest.fixture(scope="module")
def docs(spark):
    """Random letters with shared passages, copies, null and empty texts, null and repeated ids, and one long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 3)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(30)
    texts = [text(rng.randint(1, 40)) + rng.choice([" ", "\n ", "  "]) + (shared if k % 3 == 0 else "") for k in range(60)]
    texts += [texts[0], texts[0], None, "", " \n", text(8000), "a b " * 40, "Été, 漢字 <|endoftext|> <0x0A> &amp;\tX", "mark ▁ inside", "-" * 3000]
    ids = [None if k == 5 else 7 if k == 6 else k for k in range(len(texts))]
    return spark.createDataFrame([(k, t, "x", None) for k, t in zip(ids, texts)], SCHEMA)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_passages_that_start_elsewhere_are_removed(docs):
    rows, window = docs.collect(), 7
    words = [(r.text or "").encode().split() for r in rows]
    starts = Counter(tuple(own[k : k + window]) for own in words for k in range(len(own) - window + 1))
    want = []
    for r, own in zip(rows, words):
        gone = {k + j for k in range(len(own) - window + 1) if starts[tuple(own[k : k + window])] > 1 for j in range(window)}
        want.append((r.doc_id, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    assert sum(w[2] for w in want) > 500
    # The smallest sketch is full and lets every window through to the exact count.
    for bits in (4, 22):
        got = repeated_passages.drop_repeated_passages(docs, window, bits).select("doc_id", "n_words", "n_removed", "kept").collect()
        assert _sorted(map(tuple, got)) == _sorted(want)


def test_ranks_match_scores_of_all_documents(spark, docs):
    items = [("a", "ab CD, e ab"), ("b", None), ("c", "zz unknown"), (None, "漢字 abc"), ("d", " ".join(r.text or "" for r in docs.limit(9).collect())), ("a", "dd")]
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    n, total, holders = sum(1 for _, c in found if c), sum(c.total() for _, c in found), Counter(t for _, c in found for t in c)
    want = []
    for name in {i for i, _ in items}:
        own = {t for i, text in items if i == name for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in own}
        score = lambda c: sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * n // total))) for t, w in weight.items() if t in c)
        best = sorted((-score(c), k is None, k or 0) for k, c in found if score(c) > 0)[:10]
        want += [(name, rank, None if empty else k, -s) for rank, (s, empty, k) in enumerate(best, 1)]
    table = spark.createDataFrame(items, "item_id string, text string")
    for block_chars in (1_000_000, 3000):
        assert _sorted(map(tuple, lexical_search.search(docs, table, 10, block_chars).collect())) == _sorted(want)


def _aligned(text, a, b, tokenizers):
    """Groups of a whole text by the places at which tokens of both end; none if a tokenizer changes its bytes."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelt = [[size[k] for k in own] for own, size in zip(ids, (tokenizers.bytes_a, tokenizers.bytes_b))]
    if any(b"".join(own) != (" " + text).encode() for own in spelt):
        return []
    ends = [[sum(map(len, own[: k + 1])) for k in range(len(own))] if len(own) < 400 else _running(own) for own in spelt]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([k for k, e in zip(own, end) if low < e <= cut] for own, end in zip(ids, ends)) for low, cut in zip([0, *cuts], cuts)]


def _running(tokens):
    ends, at = [], 0
    for token in tokens:
        at += len(token)
        ends.append(at)
    return ends


def test_token_groups_match_whole_texts(docs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizers = alignment.Tokenizers(*(open(path, "rb").read() for path in paths))
    plain = Tokenizer.from_file(paths[0])
    plain.encode_special_tokens = True
    rows = [r for r in docs.collect()]
    groups = [_aligned(r.text, plain, tokenizers.b, tokenizers) for r in rows]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    holders, best = Counter(pair for own in links for pair in own), Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    want = []
    for r, own, linked in zip(rows, groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        sums = sum(n for p, n in linked.items() if holders[p] == best[p[0]]), sum(n * holders[p] for p, n in linked.items())
        want.append((r.doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), linked.total(), *sums, hashlib.sha256(text.encode()).hexdigest() if own else ""))
    assert sum(1 for w in want if not w[1]) == 3  # null, empty, and the text with the mark that stands for a space
    for chunk in (200, 1 << 16):
        assert _sorted(map(tuple, alignment.align_documents(docs, *paths, chunk).collect())) == _sorted(want)


def test_fragments_may_be_joined_in_any_order():
    rng = random.Random(8)
    for _ in range(300):
        ends = [sorted(rng.sample(range(1, 30), rng.randint(1, 12))) for _ in range(2)]
        tokens = [[(rng.randrange(5), e) for e in own] for own in ends]
        borders = sorted(rng.sample(range(1, 30), 2))
        parts = [alignment.align(*([t for t in own if low < t[1] <= high] for own in tokens), 5) for low, high in zip([0, *borders], [*borders, 99])]
        whole = alignment.align(*tokens, 5)
        for made in ((parts[0] + parts[1]) + parts[2], parts[0] + (parts[1] + parts[2])):
            assert (made.groups, made.pairs, made.counts.tolist()) == (whole.groups, whole.pairs, whole.counts.tolist())
            assert [list(map(list, x)) for x in (made.head, made.tail)] == [list(map(list, x)) for x in (whole.head, whole.tail)]


def test_empty_tables(spark, docs):
    nothing, items = docs.limit(0), spark.createDataFrame([("a", "ab")], "item_id string, text string")
    folder = os.environ["TOKENIZER_DIR"]
    assert repeated_passages.document_repeats(nothing).count() == 0
    assert lexical_search.search(nothing, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    assert alignment.align_documents(nothing, *(os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))).count() == 0
