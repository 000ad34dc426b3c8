"""Each corpus operation against a plain version of itself, and on odd and empty tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kiln.llm import (copies, credentials, huffman, jobs, languages, mixing, near_vectors, ngram_model, packing, quality,
                      similar_texts, token_store)
from kiln.llm.components import components
from kiln.llm.tokens import encoder, tokenizer_file

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_languages_held_out(spark, small_tables):
    found = jobs.document_languages(spark, small_tables).join(
        spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)


def test_language_ngrams_and_distance_same_as_plain_version(monkeypatch):
    monkeypatch.setattr(languages, "SEGMENT", 7)
    draw = random.Random(9)
    for _ in range(200):
        text = "".join(draw.choices("abC éÉß,1ж漢 ", k=draw.randint(0, 40)))
        padded, want = f" {text.lower()} ", Counter()
        padded = "".join(c if c.isalpha() else "\0" for c in padded)
        for at in range(len(padded)):
            for n in (1, 2, 3):
                gram = padded[at:at + n]
                if len(gram) == n and (gram[1] != "\0" if n == 3 else gram.strip("\0")):
                    want[gram] += 1
        grams, counts = languages.ngrams(text)
        assert sorted(counts.tolist()) == sorted(want.values())


def test_held_out_flags(spark, small_tables):
    for job, folds, fold in ((jobs.document_languages, 4, 2), (jobs.document_quality, 5, 0), (jobs.document_likelihoods, 7, 2)):
        for r in job(spark, small_tables).select("doc_id", "held_out").collect():
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)


def test_languages_odd(odd_documents, no_documents):
    profiles = languages.fit_profiles(odd_documents)
    found = {r.doc_id: r for r in languages.identify(odd_documents, profiles).collect()}
    assert found[1].lang_pred == "en" and found[2].lang_pred == "de"
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (4, 5, 6, 7))
    kept = languages.recognised(odd_documents, profiles)
    assert kept.columns == odd_documents.columns and kept.count() == 9
    assert {r.lang_pred for r in languages.identify(odd_documents, languages.fit_profiles(no_documents)).collect()} == {"und"}


def test_copies_match_plain_grouping(odd_documents, no_documents):
    found = {r.doc_id: r for r in copies.exact_copies(odd_documents, runs=8, fan_in=2).collect()}
    plain = {}
    for r in odd_documents.select("doc_id", "text").distinct().collect():
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    for text, ids in plain.items():
        for i in ids:
            assert found[i].keep_id == min(x for x in ids if x is not None) and found[i].group_size == len(ids)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[9].n_rows == 2 and len(found) == 12
    left = copies.without_copies(odd_documents)
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 6, 7, 8, 11, 12] and left.columns == odd_documents.columns
    assert copies.exact_copies(no_documents).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    shared, own = "Ab3dEf6hIj9kLmNoPqRsTu", "Zx9wVu6tSr3qPoNmLkJiHg"
    rows = [(i, f"see {shared} here", f"s{i}") for i in range(5)]
    rows += [(10, f'Password = "abcdef123456" and {own}', "s1"), (11, "AKIA" + "A1B2" * 4 + " deadbeefdeadbeef", "s2"),
             (12, None, None), (13, "token: short", "s1")]
    found = {r.doc_id: r for r in credentials.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert found[0].spans == "" and found[0].n_copied == 1
    assert found[10].spans == "assign:0:24,opaque:30:52" and found[10].n_live == 2
    assert found[10].base_sha256 == hashlib.sha256(b"assign:0:24").hexdigest()
    assert found[11].spans == "access:0:20,hex:21:37" and (found[11].n_access, found[11].n_hex) == (1, 1)
    assert found[12].base_sha256 == found[13].base_sha256 == hashlib.sha256(b"").hexdigest()


def _plain_spans(text):
    """The base patterns as stated, each kind by itself, and their digest."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    names = ["assign", "access", "hex"]
    return found, hashlib.sha256(",".join(f"{names[k]}:{s}:{e}" for s, k, e in sorted(found)).encode()).hexdigest()


def test_secrets_same_as_plain_version(spark, no_documents):
    # Random strings, made up for the test, that often look like secrets.
    draw = random.Random(8)
    parts = ["password", "API_KEY", "token", "AKIA", "'", '"', " ", " = ", ":", "0123456789abcdef", "ABCDEFGHIJKLMN", "zZ9_", "é", "\n", "ab12cd34ef56ab78"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(2000)]
    texts += texts[:20]
    rows = [(i % 1990, t, "s", "mine", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, spans string, n_live int")
    got = Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in credentials.find_secrets(docs).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        found, digest = _plain_spans(text)
        want[(doc_id, *(sum(k == kind for _, k, _ in found) for kind in range(3)), digest)] += 1
    assert got == want
    assert credentials.find_secrets(no_documents).count() == 0


def test_long_text_full_of_keys_is_scanned_in_linear_time():
    begun = time.process_time()
    spans = credentials.find("token=Ab3dEf6hIj9kLm Zx9wVu6tSr3qPoNmLkJiHg " * 50_000)  # made up for the test
    assert len(spans) == 100_000 and time.process_time() - begun < 10


def test_secrets_copied_within_one_owner(spark):
    """A value in many different texts of one owner is an example; one in many copies of a single text is not."""
    # Both keys are made up for the test.
    example, own = "Ab3dEf6hIj9kLmNoPqRsTu", "Zx9wVu6tSr3qPoNmLkJiHg"
    rows = [(i, f"page {i} shows {example}", "s") for i in range(30)] + [(i, f"only {own}", "s") for i in range(30, 60)]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {(r.doc_id < 30, r.n_live, r.n_copied, r.spans == "") for r in found} == {(True, 0, 1, True), (False, 1, 0, False)}


def test_quality_separates(spark):
    # Good and bad texts are made up for the test.
    draw = np.random.default_rng(3)
    words = np.array("river stone house garden letter winter morning paper friend window".split())
    texts = [(i, " ".join(draw.choice(words, 80)) if i % 2 else "!! ".join(w.upper() for w in draw.choice(words, 80))) for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(950, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(150, 200)) and 0 <= scores[900] == scores[901] <= 1
    alone = quality.fit_quality(docs, labels.limit(0))
    assert all(abs(r.score - 0.5) < 1e-9 for r in quality.score_quality(docs, alone).collect())


def test_huffman_round_trip():
    draw = np.random.default_rng(1)
    for symbols in (draw.zipf(1.3, 5000) % 3000, np.zeros(700, np.int64), np.arange(2), 2 ** np.arange(12)):
        counts = np.bincount(symbols)
        lengths = huffman.code_lengths(counts, 12)
        assert lengths.max() <= 12 and sum(2.0 ** -x for x in lengths[lengths > 0]) <= 1
        bits, marks = huffman.encode(symbols, lengths, huffman.canonical_codes(lengths))
        sizes = np.minimum(len(symbols) - huffman.LANE * np.arange(len(marks)), huffman.LANE)
        assert (huffman.decode(bits, marks, sizes, huffman.decoding_table(lengths)) == symbols).all()


def _whole_ids(texts, end):
    whole = Tokenizer.from_file(tokenizer_file())
    return [np.append(e.ids, end).astype("<u4") for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_encoder_equals_whole_texts():
    draw = random.Random(4)
    letters = "abcXYZ  \n\t'sdm.,;:!?-_1234éÉßÿ÷×ªºİIıΣσςǅé\u0301\u0307漢字\u00a0\u2003\x1c\x00\r<|>"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(20_000)]
    texts += ["ANKARA BELEDİYESİ, 2024", "<|endoftext|> a<|endoftext|>b , .a a..", "", "x" * 200_000, None]
    coded = encoder(tokenizer_file())
    whole = _whole_ids(texts, 7)
    assert coded.encode(pa.array([t or "" for t in texts]), 7).to_pylist() == [x.tobytes() for x in whole]
    assert coded.encode(pa.array(["", "a b"])).to_pylist() == [b"", _whole_ids(["a b"], 0)[0][:-1].tobytes()]
    assert len(coded.encode(pa.array([], pa.string()))) == 0


def test_token_store_round_trip(odd_documents, no_documents):
    rows = sorted(odd_documents.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    stored = token_store.read_store(odd_documents.sparkSession, token_store.write_store(odd_documents, tokenizer_file())).collect()
    stored.sort(key=lambda r: r.start)
    ids = _whole_ids([r.text for r in rows], 1)
    assert [r.doc_id for r in stored] == [r.doc_id for r in rows]
    assert [bytes(r.ids) for r in stored] == [x.tobytes() for x in ids]
    assert [r.start for r in stored] == (np.cumsum([len(x) for x in ids]) - [len(x) for x in ids]).tolist()
    empty = token_store.write_store(no_documents, tokenizer_file())
    assert token_store.read_store(no_documents.sparkSession, empty).count() == 0


def test_packing(odd_documents, no_documents):
    rows = packing.pack(odd_documents, tokenizer_file(), capacity=256).collect()
    ids = _whole_ids([r.text for r in odd_documents.collect()], 0)
    assert sum(r.length for r in rows) == sum(map(len, ids))
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.start == 256 * r.piece
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= -(-sum(map(len, ids)) // 256) + 1
    crcs = sorted(zlib.crc32(x[i:i + 256].tobytes()) for x in ids for i in range(0, len(x), 256))
    assert crcs == sorted(r.ids_crc32 for r in rows)
    assert packing.pack(no_documents, tokenizer_file()).count() == 0


def test_local_search_empties_bins():
    sizes = [6, 3, 5, 4, 2]
    packed = packing.local_search([[0, 1], [2, 3], [4]], sizes, 10)
    assert sorted(i for b in packed for i in b) == [0, 1, 2, 3, 4] and len(packed) == 2


def test_local_search_offers_every_fuller_bin():
    """Only the last of many partners has room for the smallest piece."""
    sizes = [2, 8] + [9] * 200
    packed = packing.local_search([[i] for i in range(len(sizes))], sizes, 10)
    assert sorted(i for b in packed for i in b) == list(range(len(sizes))) and len(packed) == 201


def test_equal_pieces_pack_at_once():
    for length in (101, 30, 1500):
        begun = time.process_time()
        bins = packing.best_fit([length] * 20_000, 2048)
        packed = packing.local_search(bins, [length] * 20_000, 2048)
        assert len(packed) == -(-20_000 // (2048 // length)) and time.process_time() - begun < 2


def test_local_search_keeps_items_and_bounds():
    draw = random.Random(6)
    for _ in range(20):
        sizes = draw.choices([1, 2, 5, 30, 33, 47, 60, 99], k=200)
        bins = [[i] for i in range(200)]
        packed = packing.local_search(bins, sizes, 100)
        assert sorted(i for b in packed for i in b) == list(range(200))
        assert max(sum(sizes[i] for i in b) for b in packed) <= 100 and len(packed) <= -(-sum(sizes) // 100) * 1.3 + 2


def test_ngram_model_sums_to_one(odd_documents, no_documents):
    model = ngram_model.fit_ngrams(odd_documents)
    vocabulary = np.concatenate([np.arange(model.n_words), [model.n_words]])
    for context in (model.end_id, 0, 3):
        ids = np.column_stack([np.full(len(vocabulary), context), vocabulary]).ravel()
        first = np.zeros(1, np.int64)
        assert math.isclose((10 ** model.log10(ids, first)[1::2]).sum(), 1, rel_tol=1e-9)
    rows = {r.doc_id: r for r in ngram_model.score_texts(odd_documents, model).collect()}
    tokens = [len(WORDS.findall(r.text or "")) + 1 for r in odd_documents.collect()]
    assert rows[4].n_tokens == 1 and rows[1].n_known == rows[1].n_tokens and rows[1].train_tokens == sum(tokens)
    assert rows[1].score > rows[1].base_score
    unread = ngram_model.score_texts(odd_documents, ngram_model.fit_ngrams(no_documents)).collect()
    assert all(r.score == r.base_score == r.n_known == 0 for r in unread)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(spark, no_documents, odd_documents, size, percent):
    draw = np.random.default_rng(size)
    rows = []
    for base in range(12):
        text = [f"w{base}x{i}" for i in range(60)]
        for _ in range(8):
            own = list(text)
            for at in draw.integers(0, 60, draw.integers(0, 5)):
                own[at] = f"e{draw.integers(1 << 30)}"
            rows.append((len(rows), " ".join(own)))
    rows += [(1000, None), (1001, " "), (1002, "one two"), (1003, "One  Two"), (1004, "two one")]
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    if size == 5:
        assert similar_texts.similar_groups(no_documents).count() == 0
        odd = {r.doc_id: r.component_id for r in similar_texts.similar_groups(odd_documents).collect()}
        assert odd[None] == odd[3] == odd[12] == 1 and odd[9] == 2 and odd[4] == 4


def test_similar_groups_with_repeated_ids(spark):
    """Rows of one doc_id with different texts keep apart, and each text still finds its own partners."""
    def text(start):
        return " ".join(f"w{i}" for i in range(start, start + 100))

    rows = [(5, text(0)), (5, text(1000)), (5, text(1000)), (7, text(0) + " end"), (8, text(1000) + " end"), (9, text(2000))]
    found = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(5, 5), (5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_components(spark):
    chain = [(i, i + 1) for i in range(20, 40)] + [(3, 1), (1, 3), (5, 5), (None, 2), (9, 8), (8, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 20 for i in range(20, 41)} | {i: 1 for i in (1, 3, 8, 9)}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((30, 16))
    rows = [(i, (base[i % 30] + 0.05 * draw.standard_normal(16)).tolist(), i % 2) for i in range(600)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, rows[0][1], None), (703, [float("nan")] * 16, 1), (704, [None] * 16, 0), (705, rows[0][1][:4], 0)]
    found = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:600]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(600) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(600)] == near.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(700, 706)) and len(found) == 606


def test_near_vectors_join_large_families(spark):
    """Two families of copies are one component when single members link, however many copies each has."""
    draw = np.random.default_rng(4)
    one, other = np.linalg.qr(draw.standard_normal((32, 2)))[0].T
    centres = [one, 0.985 * one + math.sqrt(1 - 0.985 ** 2) * other]
    rows = [(i, (centres[i % 2] + 1e-4 * draw.standard_normal(32)).tolist(), 1) for i in range(400)]
    rows += [(i, draw.standard_normal(32).tolist(), 1) for i in range(400, 1200)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (399, 0) if i < 400 else (0, i) for i in range(1200)}


def test_mix_meets_targets(spark, odd_documents, no_documents):
    rows = [(i, f"s{i % 3}", ["en", "de"][i % 2], ["x", "y"][i // 2 % 2], 10 + i % 7) for i in range(4000)]
    measured = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, tokens bigint")
    targets = {"lang": {"en": 0.8, "de": 0.2}, "topic": {"x": 0.5, "y": 0.5}}
    drawn = mixing.draw(measured, mixing.fit_mix(measured, targets)).toPandas()
    shares = (drawn.probability * drawn.tokens).groupby(drawn.lang).sum()
    assert math.isclose(shares["en"] / shares.sum(), 0.8, rel_tol=1e-6) and drawn.probability.max() == 1
    got = drawn[drawn.selected].groupby("lang").tokens.sum()
    assert abs(got["en"] / got.sum() - 0.8) < 0.05
    odd = mixing.measure(odd_documents)
    assert mixing.draw(odd, mixing.fit_mix(odd)).where("selected is null").count() == 0
    none = mixing.measure(no_documents)
    assert mixing.draw(none, mixing.fit_mix(none)).count() == 0


def test_mix_keeps_its_rate_beside_tiny_sources(spark):
    """One tiny source does not shrink the others, and targets that exclude each other leave no text without a chance."""
    schema = "doc_id bigint, source string, lang string, topic string, tokens bigint"
    rows = [(i, f"s{i % 20}", "en", "x", 1000) for i in range(2000)] + [(5000, "tiny", "en", "x", 10)]
    measured = spark.createDataFrame(rows, schema)
    drawn = mixing.draw(measured, mixing.fit_mix(measured, rate=0.5)).toPandas()
    assert math.isclose((drawn.probability * drawn.tokens).sum(), 0.5 * drawn.tokens.sum(), rel_tol=1e-6)
    rows = [(i, "german" if i % 2 else "both", "de" if i % 4 else "en", "x", 1000) for i in range(2000)]
    measured = spark.createDataFrame(rows, schema)
    apart = {"source": {"german": 0.7, "both": 0.3}, "lang": {"en": 0.6, "de": 0.4}}
    drawn = mixing.draw(measured, mixing.fit_mix(measured, apart, rate=0.5)).toPandas()
    assert drawn.probability.notna().all() and drawn.probability.min() > 0.02
    assert math.isclose((drawn.probability * drawn.tokens).sum(), 0.5 * drawn.tokens.sum(), rel_tol=1e-6)


def test_every_source_meets_its_target(spark):
    """Far more sources than languages, against a plain raking of the whole table."""
    pick = random.Random(3)
    rows = [(i, f"s{i % 1500}" if i % 31 else None, pick.choice(["en", "en", "de", "fr"]), pick.choice("xxy"), pick.randint(5, 40)) for i in range(20000)]
    measured = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, topic string, tokens bigint")
    drawn = mixing.draw(measured, mixing.fit_mix(measured)).toPandas()
    assert len(drawn) == len(rows) and drawn.probability.max() == 1
    drawn["source"] = drawn.source.fillna("")
    whole = drawn.tokens.sum()
    for margin in mixing.MARGINS:
        natural = drawn.groupby(margin).tokens.sum()
        wanted = natural.drop("", errors="ignore") ** 0.7
        wanted *= (1 - natural.get("", 0) / whole) / wanted.sum()
        got = (drawn.weight * drawn.tokens).groupby(drawn[margin]).sum() / (drawn.weight * drawn.tokens).sum()
        assert np.allclose(got.drop("", errors="ignore"), wanted, rtol=1e-5)
    cells = drawn.groupby(mixing.MARGINS).agg(n=("tokens", "sum"), w=("weight", "first")).reset_index()
    places = [np.unique(cells[m], return_inverse=True) for m in mixing.MARGINS]
    table = np.zeros([len(p[0]) for p in places])
    at = tuple(p[1] for p in places)
    table[at] = cells.n
    goals = [np.array([(cells.n * cells.w)[cells[m] == x].sum() for x in p[0]]) / whole
             for m, p in zip(mixing.MARGINS, places, strict=True)]
    assert np.allclose(mixing.rake(table, goals)[at], cells.w, rtol=1e-4)
