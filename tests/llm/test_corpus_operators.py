"""Corpus operators against brute force, round trips and held-out accuracy, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendspark.llm import chat, exact_copies, frames, language, near_copies, packing, pieces, quality, repeats, sharding, toxicity
from lendspark.llm.components import components
from lendspark.llm.crf import FEATURES, Tagger, lower_case, piece_words, word_features, word_scores, words_of
from lendspark.sources.store import TableStore

SCHEMA = "doc_id long, text string, lang string, source string, spans string"
ODD = [None, "", " \n\t", "a", "Ünï çödé 日本語 😀", "same words " * 400, "same words " * 400, "tie", "TIE", "x" * 5000]


def table(spark, texts, langs=None):
    """Documents with an extra column whose name an operator also uses."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], None if i % 7 == 3 else f"s{i % 3}", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    base = [prose(rng, int(n)) for n in rng.integers(1, 300, 30)]
    shared = prose(rng, 60)
    near = [base[3] + " tail", base[3].upper(), base[4].replace("a", "b", 1)]
    return ODD + base + base[:4] + near + [prose(rng, 20) + shared + prose(rng, 9), shared + "é" + prose(rng, 50)]


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_copies_match_grouping_by_text(spark, texts, bits):
    got = {r.doc_id: r for r in exact_copies.exact_copies(table(spark, texts), hash_bits=bits).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").encode().lower()].append(i)
    for data, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(data).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_chunks_join_to_the_text_and_follow_content(texts):
    data = " ".join(t or "" for t in texts).encode()
    chunks = exact_copies.cut_chunks(data)
    assert b"".join(chunks) == data and len(chunks) > 3
    assert chunks[-1] == exact_copies.cut_chunks(b"new start " * 30 + data)[-1]


def _fingerprint(text):
    import xxhash
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark, texts):
    got = {r.doc_id: r for r in near_copies.near_copies(table(spark, texts)).collect()}
    prints = [_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(texts))] == [(f"{p:016x}", r) for p, r in zip(prints, root)]


@pytest.mark.parametrize("crowd", [1, 12, 64])
def test_links_connect_every_pair_within_two_bits(spark, crowd):
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(0, 1 << 62, 20)}
    for v in list(values):  # crowds of fingerprints around each other
        values |= {v ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (15, 2))}
    values = sorted(values)
    prints = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fp long, node long")
    got = {r.node: r.component for r in components(near_copies.near_links(prints, crowd=crowd)).collect()}
    root = list(range(len(values)))
    near = [[j for j, b in enumerate(values) if (a ^ b).bit_count() <= 2] for a in values]
    for _ in values:
        root = [min(root[j] for j in js) for js in near]
    assert [got.get(i, i) for i in range(len(values))] == root


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_match_counting_every_window(spark, texts, crowd, monkeypatch):
    length = 100
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = repeats.repeated_spans(table(spark, texts).select(F.col("doc_id").alias("key"), "text"), length, crowd).collect()
    got = defaultdict(set)
    for r in found:
        got[r.key] |= set(range(r.start, r.start + r.windows))
    for i, d in enumerate(data):
        assert got[i] == {j for j in range(len(d) - length + 1) if counts[d[j:j + length]] > 1}


def test_removed_passages_leave_the_rest(spark, texts):
    for r in repeats.remove_repeats(table(spark, texts), 200, carry=("lang",)).collect():
        data = (texts[r.doc_id] or "").encode()
        cut = set().union(*(range(s.start, s.end) for s in r.spans)) if r.spans else set()
        assert bytes(r.kept) == bytes(b for i, b in enumerate(data) if i not in cut) and r.lang == "en"


def test_shards_have_near_equal_bytes_and_gapless_places(spark, texts, tmp_path):
    docs, store = table(spark, texts * 20).withColumn("doc_id", F.monotonically_increasing_id()), TableStore(spark, str(tmp_path))
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = sharding.shard_by_slots(docs, store, size, 4).collect()
    held, places = Counter(), defaultdict(list)
    for r in rows:
        held[r.shard] += len((r.text or "").encode()) + 1
        places[r.shard].append(r.place)
    assert max(held.values()) - min(held.values()) < 0.01 * sum(held.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    version, before = sharding.current_map(store)
    sharding.shard_by_slots(docs, store, size, 5).collect()
    again, after = sharding.current_map(store)
    assert (version, again) == (1, 2)
    assert sum(a == b for a, b in zip(before, after)) > 0.7 * len(before)  # slots that need not move stay


def test_packing_keeps_every_id_once_and_fills_windows(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(table(spark, texts), path, window=128, grain=16, bucket_tokens=1500).collect()
    ids, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert [x for _, part in sorted(ids[i]) for x in part] == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    for k, parts in windows.items():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) == 128 or k == max(windows)


def test_pieces_equal_the_library_and_tile_the_text(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(table(spark, [*texts, "▁ a ▁▁b  "]), path, decode=True).collect():
        text = [*texts, "▁ a ▁▁b  "][r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.ids)
        assert r.ends[-1] == len(text.encode()) and r.ends == sorted(r.ends)


def test_character_map_equals_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    for text in ["ﬁ ｆｕｌｌ ① ½", "  two  spaces ", "が é", "", "plain"]:
        got, source = pieces.CharacterMap(spec.precompiled_charsmap).normalise(text.encode(), True)
        want = library.normalize(text).replace("▁", " ").strip()
        assert got.decode() == want and len(source) == len(got) + 1


def test_quality_counts_match_plain_python(spark, texts):
    rows = quality.count_faults(table(spark, [*texts, "a b c x\na b c\na b c\n\n*|*"])).collect()
    for r in rows:
        text = r.text or ""
        words = text.encode().split()
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_quality_keeps_prose_like_the_trusted_and_drops_symbols(spark):
    rng = np.random.default_rng(1)
    texts = [prose(rng, 80) if i % 4 else " ".join(w + "%%%" for w in prose(rng, 80).split()) for i in range(80)]
    docs = table(spark, texts)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, docs.where("doc_id < 40 and doc_id % 4 > 0")).collect()}
    assert kept == {i: i % 4 > 0 for i in range(80)}


def test_every_trusted_document_counts(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    other = spark.range(5000, 5100).select(F.col("id").alias("doc_id"), F.lit("else").alias("text"))
    ratios = quality.trusted_ratios(docs.union(other), docs, bins=64)
    runs, pairs = 5000 + 1, 2 * 5000 + 64
    assert any(r == pytest.approx(np.log(runs / pairs) - np.log(runs / (pairs + 200))) for r in ratios)


def test_languages_are_told_apart_on_unseen_text(spark):
    rng = np.random.default_rng(2)
    letters = {"en": "abcdefgh", "fr": "hijklmnà"}
    langs = ["en", "fr"] * 40
    docs = table(spark, [prose(rng, 50, letters[k]) for k in langs] + [None, "12 34"], langs + [None, None])
    tagger = language.learn_languages(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.label_languages(docs, tagger).collect()}
    assert [got[i].lang_pred for i in range(82)] == langs + ["und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_long_runs_of_letters_are_labelled_in_parts(spark):
    rng = np.random.default_rng(8)
    letters = {"en": "abcdefgh", "fr": "hijklmnà"}
    tagger = language.learn_languages(table(spark, [prose(rng, 50, letters[k]) for k in ["en", "fr"] * 20], ["en", "fr"] * 20))
    run = "".join(prose(rng, 30, letters["en"]).split())[:60] + "".join(prose(rng, 90, letters["fr"]).split())[:180]
    assert language.label_languages(table(spark, [run]), tagger).first().lang_pred == "fr"
    assert len(set(word_features("a" * 40 + "xyz" + "a" * 40, {})) - set(word_features("a" * 83, {}))) >= 5


def test_rare_languages_are_learned_also_from_long_texts_alone(spark):
    rng = np.random.default_rng(7)
    letters = {"en": "abcdefgh", "fr": "hijklmnà", "pl": "opqrstuł"}
    langs = ["en"] * 200 + ["fr"] * 4 + ["pl"] * 4
    texts = ["12 " * 900 * (k == "pl") + prose(rng, 600 if k == "pl" else 50, letters[k]) for k in langs]
    docs = table(spark, texts, langs)
    tagger = language.learn_languages(docs.where("doc_id % 2 = 0").withColumn("doc_id", F.nullif("doc_id", F.lit(204))), rows=20, longest=2000)
    got = {r.doc_id: r.lang_pred for r in language.label_languages(docs, tagger).collect()}
    assert [got[i] for i in range(len(langs))] == langs


def test_toxic_words_are_found_with_their_places(spark):
    rng = np.random.default_rng(4)
    # Made-up insults stand in for toxic words.
    texts = [prose(rng, 40) + (" zorgface and quibblehead " if i % 3 == 0 else " and ") + prose(rng, 40) for i in range(120)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)] + [(5000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.find_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert [got[i].score >= 0.5 for i in range(122)] == [i % 3 == 0 for i in range(120)] + [False, False]
    found = {texts[0][s.start:s.end] for s in got[0].spans}
    assert found & {"zorgface", "quibblehead", "zorgface and quibblehead"}


def test_places_of_toxic_words_hold_where_lower_case_is_longer():
    text = "İİ ½ zorgface"  # the insult is made up
    assert words_of(lower_case(text)) == ["ii", "zorgface"]
    assert toxicity._spans(text, np.array([False, True])) == [{"start": 5, "end": 13}]


def test_texts_of_number_signs_have_no_language(spark):
    texts = [prose(np.random.default_rng(i), 40, "abc" if i % 2 else "xyz") for i in range(40)]
    docs = table(spark, texts, ["ab" if i % 2 else "xy" for i in range(40)])
    signs = spark.createDataFrame([(1, "½ ² ①")], "doc_id long, text string")
    assert language.label_languages(signs, language.learn_languages(docs)).first().lang_pred == "und"


def test_shards_keep_columns_of_the_same_name(spark, texts, tmp_path):
    docs = table(spark, texts).withColumn("shard", F.lit("mine"))
    row = sharding.shard_by_slots(docs, TableStore(spark, str(tmp_path)), F.lit(1), 2, key=("doc_id", "shard")).first()
    assert row.own_shard == "mine" and row.shard in (0, 1)


def test_windows_follow_the_mixture_and_carry_what_is_owed(spark):
    rng = np.random.default_rng(7)
    sources = [None if i % 4 == 0 else "" if i % 4 == 1 else "big" for i in range(240)]
    docs = spark.createDataFrame([(i, prose(rng, 60), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=2048, grain=32, bucket_tokens=8000).collect()
    held = Counter()
    for r in rows:
        held[r.sequence_id, sources[r.doc_id]] += r.length
    last = max(r.sequence_id for r in rows)
    total = sum(held.values())
    for source in (None, "", "big"):
        share = sum(n for (_, s), n in held.items() if s == source) / total
        filled = 0
        for window in range(last - 1):
            filled += held[window, source]
            assert abs(filled - share * 2048 * (window + 1)) < 600  # no drift over windows and buckets


def test_layouts_become_turns_and_control_strings_come_back(spark):
    # Made-up records, one of each layout, with texts that look like the template's own marks.
    hard = "\\### <turn> <\\/turn> </turn> ok"
    q, a = hard.replace("\\", "\\\\"), "fine"
    records = [f'{{"messages": [{{"role": "user", "content": "{q}"}}, {{"role": "assistant", "content": "{a}"}}]}}',
               f'{{"conversations": [{{"from": "human", "value": "{q}"}}, {{"from": "gpt", "value": "{a}"}}]}}',
               f'{{"prompt": "{q}", "response": "{a}"}}', f'{{"instruction": "{q}", "output": "{a}"}}', '{"other": 1}', None]
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string").withColumn("record", F.parse_json("record"))
    out = chat.read_back(chat.format_turns(chat.canonical_turns(df))).orderBy("conv_id").collect()
    digest = hashlib.sha256(f"user\n{hard}\nassistant\nfine\n".encode()).hexdigest()
    assert [(r.n_turns, r.turns_sha256, r.loss_chars) for r in out[:4]] == [(2, digest, 4)] * 4
    assert [r.n_turns for r in out[4:]] == [0, 0]


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = table(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (exact_copies.exact_copies(docs), near_copies.near_copies(docs), repeats.remove_repeats(docs), packing.pack(docs, path),
                quality.judge_quality(docs, docs), language.label_languages(docs, language.learn_languages(docs)),
                toxicity.find_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
                sharding.shard_by_slots(docs, TableStore(spark, str(tmp_path)), F.lit(1))):
        assert out.count() == 0


def test_folds_follow_the_id_as_text(spark):
    rows = spark.range(50).select("id", language.fold_of(F.col("id"), 3).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 3 for r in rows)


def test_pieces_of_text_score_like_their_words():
    random = np.random.default_rng(1)
    tagger = Tagger(["a", "b", "c"], {"house": "b"})
    tagger.weights, tagger.change = random.normal(size=tagger.weights.shape), random.normal(size=(3, 3))
    words = ["a", "of", "the", "house", "lettersandmoreletters", "straße"]
    expected = [tagger.weights[word_features(w, tagger.lexicon)].sum(axis=0) for w in words]
    assert np.allclose(tagger._scores(words), expected, atol=1e-5)
    texts = ["The house,of 12 (Straße) a-b the house", " 3 = 4 ", "", "the"]
    by_piece = tagger.chances([t.split() for t in texts])
    by_word = tagger.chances([words_of(lower_case(t)) for t in texts])
    assert [len(t) for t in by_piece] == [8, 0, 0, 1]
    assert all(np.allclose(a, b) for a, b in zip(by_piece, by_word, strict=True))
    assert tagger.index["house,of"] < len(tagger.index)  # remembered as a whole


def test_words_of_any_script_are_scored_side_by_side():
    words, weights = ["a", "straße", "日本", "𐐨b", "naïve", "plain"], np.random.default_rng(5).normal(size=(FEATURES, 2))
    want = [weights[word_features(w, {"naïve": "x"})].sum(axis=0) for w in words]
    assert np.allclose(word_scores(words, {"naïve": "x"}, weights), want)


def test_words_of_a_piece_are_runs_of_letters():
    for piece in ["", ".", "word", "word,", "two.words", "x²", "½", "日本語.", "a" * 30, "a" * 31 + ".", "a_b", "٣a"]:
        assert piece_words(piece) == words_of(piece), piece


def test_packed_ids_are_the_tokenizers():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  Two  words. ", "A\x0bb\x1cc\x85d", "Straße ÄÖ, İI", "x <|endoftext|> Y", "日本語 😀.", "same Same same, same."]
    want = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [ids.tolist() for ids in packing.WordEncoder(path).all(texts, 1)] == want


def test_a_lean_function_drops_worker_memory_and_gets_few_rows_at_a_time():
    kept = frames.worker_memory("made up for the test", lambda: [1])
    assert frames.worker_memory("made up for the test", list) is kept
    rows = pa.RecordBatch.from_pydict({"n": list(range(2500))})
    sizes = frames.lean(lambda batches: (b.num_rows for b in batches))(iter([rows, rows.slice(0, 0), rows.slice(2400)]))
    assert list(sizes) == [1000, 1000, 500, 100]
    assert frames.worker_memory("made up for the test", list) == []
