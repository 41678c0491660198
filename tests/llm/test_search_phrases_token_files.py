"""Lexical search, phrases and token files against brute force, on texts made up here."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendspark.llm import byte_words, lexical_search, phrases, token_files
from lendspark.llm.ball_tree import BallTree
from lendspark.llm.byte_words import ByteWordEncoder
from lendspark.llm.huffman import Code, code_lengths
from lendspark.sources.scratch import new_location

LOWER = {i: i + 32 for i in range(65, 91)}
ODD = [None, "", " \n\t", "a", "Ünï çödé 日本語 😀", "Same words " * 400, "same words " * 400, "tie", "TIE", "x" * 5000, "<|endoftext|> a  b"]
SCHEMA = "doc_id long, text string, lang string, score string, ids string, words string"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i if ids is None else ids[i], t, [None, "en", "und", "fr"][i % 4], "mine", "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 5))) for _ in range(60)]
    made = []
    for n in rng.integers(1, 400, 60):
        picked = rng.zipf(1.3, n) % 60
        made.append("".join(words[i] + str(rng.choice([" ", " ", " ", " ", ", ", ".\n", "\t"])) for i in picked))
    return ODD + made + made[:5]


def _terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _ranked(docs, items, k):
    docs = [(d, Counter(_terms(t))) for d, t in docs]
    docs = [(d, c) for d, c in docs if c]
    total = sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, terms in items.items():
        scores = []
        for d, c in docs:
            m = 50 + 50 * sum(c.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores.append((-score, d is None, d or 0, d))
        out += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(s for s in scores if s[0])[:k])]
    return sorted(out, key=str)


def test_search_finds_the_highest_scores(spark, texts):
    ids = [None if i % 9 == 4 else i // 2 for i in range(len(texts))]  # some missing, others repeated
    queries = [(1, texts[20]), (1, "a tie"), (2, None), (3, ""), (4, texts[30][:60]), (5, "same"), (5, "same"), (None, "words")]
    items = defaultdict(set)
    for item, text in queries:
        items[item] |= set(_terms(text))
    frame = spark.createDataFrame(queries, "item_id long, text string")
    want = _ranked(zip(ids, texts), items, 7)
    for block_terms in (1_000_000, 3):  # all queries at once, and in several blocks
        got = lexical_search.rank_documents(table(spark, texts, ids), frame, k=7, tree_docs=16, groups=8, block_terms=block_terms)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_search_of_empty_tables_finds_nothing(spark, texts):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(table(spark, texts).limit(0), queries).count() == 0
    assert lexical_search.rank_documents(table(spark, texts), queries.limit(0)).count() == 0


def test_tree_passes_over_documents_that_cannot_win():
    rng = np.random.default_rng(6)
    terms = np.concatenate([rng.choice(50, 5, replace=False) + 50 * (i % 8) for i in range(400)])
    values = rng.integers(1, 10**10, len(terms))
    tree = BallTree(list(range(400)), np.arange(400) * 5, terms, values, np.arange(400), 400, leaf=8)
    dense = np.zeros((400, 400), np.int64)
    dense[np.repeat(np.arange(400), 5), terms] = values
    leaves = sum("leaf" in node for node in tree.nodes)
    for query in (np.array([3, 7, 9]), np.array([60, 120])):
        best = []
        read = tree.search(query, 5, best)
        scores = dense[:, query].sum(axis=1)
        assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores) if s), reverse=True)[:5]
        assert read < leaves / 2


def _phrases(rows, min_count, top):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < 50 * a:
                score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("part", [1 << 20, 40])
def test_phrases_match_counting_every_phrase(spark, texts, monkeypatch, part):
    monkeypatch.setattr(phrases, "PART", part)
    docs = table(spark, texts)
    want = _phrases([(r.text, r.lang) for r in docs.collect()], 4, 30)
    assert len(want) > 60
    assert sorted(map(tuple, phrases.collocations(docs, min_count=4, top=30).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n, different, bits", [(0, 3, 4), (700, 1, 4), (3000, 16, 4), (9000, 500, 11)])
def test_code_gives_numbers_back(n, different, bits):
    numbers = np.random.default_rng(n).zipf(1.4, n) % different
    counts = np.bincount(numbers, minlength=different)
    lengths = code_lengths(counts, bits)
    assert lengths.max() <= bits and (lengths[counts > 0] > 0).all() == (np.count_nonzero(counts) != 1)
    code = Code(lengths, bits)
    assert (code.decode(*code.encode(numbers), n) == numbers).all()


def test_limited_code_is_the_shortest():
    """Against all lengths that form a code, for a few numbers."""
    from itertools import product
    counts = np.array([1, 1, 2, 9, 30])
    best = min(sum(c * n for c, n in zip(counts, lengths)) for lengths in product(range(1, 4), repeat=5)
               if sum(2.0**-n for n in lengths) <= 1)
    assert int((counts * code_lengths(counts, 3)).sum()) == best


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _library(tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    return lambda text: library.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("part", [1 << 20, 5])
def test_word_memory_gives_the_tokenizers_ids(tokenizer, monkeypatch, part):
    monkeypatch.setattr(byte_words, "PART", part)
    rng, encode, library = np.random.default_rng(8), ByteWordEncoder(tokenizer), _library(tokenizer)
    letters = [*"ab cd  \n\t 12.,'<|>é日 \xa0\x85\x1c\x1f 😀", "<|endoftext|>", "'s", " the", "   ", "\r\n"]
    for _ in range(4000):
        text = "".join(rng.choice(letters, rng.integers(0, 25)))
        assert encode(text, 0).tolist() == library(text), repr(text)


def test_texts_encoded_together_share_their_words(tokenizer):
    encode, library = ByteWordEncoder(tokenizer), _library(tokenizer)
    texts = [None, "", "\xa0", "One two,\ntwo. One", "two\n\nOne", "two \ntwo\n", "two\n\n", " two  One ", "é. É, 日.\n日", "a\t\n\tb"]
    assert [ids.tolist() for ids in encode.all(texts, 0)] == [library(t) for t in texts]
    asked = []
    encode.words.compute = lambda words: asked.extend(words) or encode._words(words)
    encode.all(["new newer\nnew", "newer, new.\nnewer."], 0)
    assert sorted(asked) == [b"\nnew", b"\nnewer", b"new", b"newer"]


@pytest.mark.parametrize("sizes", [{}, {"file_tokens": 3000, "block_tokens": 500}])
def test_token_files_give_every_id_back(spark, texts, tokenizer, sizes):
    library, path = _library(tokenizer), new_location(spark, "token-files")
    ids = [None if i == 3 else 7 * i % len(texts) for i in range(len(texts))]
    token_files.write_token_files(table(spark, texts, ids), tokenizer, path, **sizes)
    got = {r.doc_id: (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path).collect()}
    at = 0
    for doc_id, text in sorted(zip(ids, texts), key=lambda r: -1 if r[0] is None else r[0]):
        want = library(text)
        assert got.pop(doc_id) == (at, len(want), want)
        at += len(want)
    assert not got


def test_token_files_of_an_empty_table(spark, texts, tokenizer):
    path = new_location(spark, "token-files")
    token_files.write_token_files(table(spark, texts).limit(0), tokenizer, path)
    assert token_files.read_token_files(spark, path).count() == 0
