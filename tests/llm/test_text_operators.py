"""Training-data operators on documents, against plain models on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchbook.llm import (language_id, phrases, repeated_passages, sentencepiece_codec, simhash,
                           source_mix, token_store, toxicity, winnowing)
from matchbook.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row int"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(("an", "the", "ing", "or", "é", "st", "ou")) for _ in range(rng.randint(1, 4)))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, shared passages, odd rows and clashing columns."""
    rng = random.Random(5)
    shared = " ".join(_word(rng) for _ in range(30))
    texts = [" ".join(_word(rng) for _ in range(rng.randint(1, 120))) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + " end", f"{texts[5]} {shared}", f"{shared}\n{texts[6]}"]
    texts += [None, "", "", " ", "x", "  two  words ", "a" * 300, "a" * 200, "\n\n", "日本語" * 40]
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", 0, "clash", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-3:], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_bytes_equal_brute_force(docs, texts):
    seen, want = {}, {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = set()
        for s in range(len(data) - 49):
            if seen.setdefault(data[s:s + 50], i) < i:
                gone.update(range(s, s + 50))
        want[i] = bytes(b for j, b in enumerate(data) if j not in gone)
    got = repeated_passages.find_repeats(docs).select("row.doc_id", "kept").collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    kept = repeated_passages.drop_repeats(docs)
    assert kept.columns == docs.columns


def test_buckets_tell_equal_strings():
    data = np.frombuffer(b"abcabcabcabcabcabcabcabcabcabc", np.uint8)
    bucket = repeated_passages.sort_into_buckets(data, 11)
    whole = range(len(data) - 10)
    assert all((bucket[i] == bucket[j]) == (i % 3 == j % 3) for i in whole for j in whole)


def test_many_surroundings_of_one_anchor_need_little_memory():
    """Invented surroundings of one anchor, most of them unlike any other."""
    rng = np.random.default_rng(4)
    n, anchor, reach = 60_000, b"a phrase used widely", repeated_passages.REACH
    text = rng.integers(97, 123, (n, 2 * reach + len(anchor)), np.uint8)
    text[:, reach:reach + len(anchor)] = np.frombuffer(anchor, np.uint8)
    text[n // 2:n // 2 + 100, :60] = text[:100, :60]
    text[:100, 60], text[n // 2:n // 2 + 100, 60] = ord("1"), ord("2")
    columns = {"keys": text.tobytes(), "docs": np.arange(n), "starts": np.full(n, 7, np.int32),
               "contexts": np.full(n, text.shape[1] | reach << 8, np.uint16), "texts": np.zeros(n, np.int32)}
    table = pa.table({k: [v if isinstance(v, bytes) else repeated_passages._bytes(v)]
                      for k, v in columns.items()})
    tracemalloc.start()
    found = repeated_passages._refine(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    strings = {(r["doc_id"], at) for r in found.to_pylist() for at in r["settled"]}
    assert strings == {(n // 2 + i, 7 + at) for i in range(100) for at in range(11)}
    assert peak < 20 * text.size


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    def plain(text: str) -> int:
        words = text.encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:  # at most as many rounds as documents
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = simhash.group_near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = [r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def test_different_texts_under_one_id_both_stay(spark):
    rng = random.Random(8)
    a, b = (" ".join(_word(rng) for _ in range(60)) for _ in range(2))
    rows = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (3, b)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(rows).collect())) == sorted([(1, a), (1, b)])


def test_fingerprints_two_bits_apart_share_a_cell(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    flipped = [b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for b in base]
    signed = [(i, x - 2**64 if x >= 2**63 else x) for i, x in enumerate(base + flipped)]
    prints = spark.createDataFrame(signed, "node long, bits long")
    found = {tuple(sorted((r["a"], r["b"]))) for r in simhash.near_pairs(prints).collect()}
    assert found == {(i, i + 40) for i in range(40) if base[i] != flipped[i]}


def test_winnowing_keeps_its_guarantee(docs, texts):
    a, b = "q" * 10 + texts[8] * 3, texts[8] * 3 + "z" * 7
    assert np.intersect1d(winnowing.winnow(a)[0], winnowing.winnow(b)[0]).size
    hashes, at = winnowing.winnow("ab" * 200)
    assert (np.diff(at) > 0).all() and len(hashes) == len(at)
    got = winnowing.compare_with_edits(docs).collect()
    rows = sorted([(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()])
    assert len(got) == len(rows)
    edited = [(i, hashlib.sha256((t[:len(t) - len(t) // 2] + rows[(k + 1) % len(rows)][1][:len(t) // 2])
                                 .encode()).hexdigest()) for k, (i, t) in enumerate(rows)]
    assert sorted((r["doc_id"], r["edited_sha256"]) for r in got) == sorted(edited)


def test_half_of_a_text_leaves_a_common_hash():
    rng = random.Random(6)
    for n in [*range(1, 200), 500]:
        for m in {0, 1, n // 4, n // 2}:
            text, other = ("".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(size)) for size in (n, m))
            edited = text[:n - n // 2] + other
            assert np.intersect1d(winnowing.winnow(text)[0], winnowing.winnow(edited)[0]).size, (n, m)


def test_a_short_shared_passage_is_found_in_long_texts():
    rng = random.Random(7)
    for _ in range(50):
        a, b, shared = ("".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in (900, 700, 32))
        assert np.intersect1d(winnowing.winnow(a + shared)[0], winnowing.winnow(shared + b)[0]).size


def test_pieces_equal_the_library(docs, texts):
    path = _tokenizer(sentencepiece_codec.MODEL_FILE)
    model = SentencePieceProcessor(model_file=path)
    got = sentencepiece_codec.encode_texts(docs, path, F.col("doc_id")).collect()
    for r in got:
        ids = model.encode(texts[r["row"]["doc_id"]], add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["decoded"] == model.decode(ids)
    assert len(got) == docs.count()


def test_token_files_hold_all_documents_in_order(spark, docs, texts):
    path, folder = _tokenizer(token_store.TOKENIZER_FILE), new_work_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path, folder)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in token_store.read_tokens(spark, folder).orderBy("start").collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [token_store.END_ID]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_added_tokens_inside_texts_are_encoded_like_the_library():
    path = _tokenizer(token_store.TOKENIZER_FILE)
    tokenizer, encoder, rng = Tokenizer.from_file(path), token_store.WordEncoder(path), random.Random(9)
    # Made-up texts that hold the tokenizer's own control tokens, whole, cut and in capitals.
    parts = encoder.added + [t[:-1] for t in encoder.added] + [t.upper() for t in encoder.added]
    parts += ["Word", " ", ".", "\n", "é", "two words "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(2000)]
    got = encoder.encode(pa.array(texts + [None]))
    assert [g.tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts] + [[]]


def test_repeated_rows_reach_the_target(spark):
    rows = [(i, f"a b {i}", "s") for i in range(100)] + [(7, "c d e", "s")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, share=0.5)
    target, taken = mixed.agg(F.first("target"), F.sum("taken")).first()
    assert abs(taken - target) <= 3
    assert source_mix.repeat_to_mix(docs).count() > 1.2 * docs.count()


def test_one_document_is_found_in_token_files(spark, tmp_path):
    texts = [(i, [i + 2] * (i % 5) + [token_store.END_ID]) for i in range(30)]
    held, names = [np.array(ids, "<u2") for _, ids in texts], [i for i, _ in texts]
    block = token_store._block(0, 0, 0, held, names, np.dtype("<u2"))
    path = str(tmp_path / "blocks")
    spark.createDataFrame(block.to_pylist(), token_store.BLOCK).write.parquet(path)
    for i in (0, 13, 29):
        (found,) = token_store.find_document(spark, path, i).collect()
        assert (found["doc_id"], np.frombuffer(found["ids"], "<u4").tolist()) == texts[i]
    assert token_store.find_document(spark, path, 30).isEmpty()


def test_select_finds_each_boundary():
    rng = np.random.default_rng(2)
    for top in (1, 2, 60, 100_000):
        values = np.cumsum(rng.integers(0, top, 700))
        coded = token_store.EliasFano.encode(values)
        assert (coded.values() == values).all()
        assert [coded.select(i) for i in range(0, 700, 13)] == values[::13].tolist()


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), f"s{i % 4}" if i % 8 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows + [(4000, None, "s1"), (4001, "", "s1")],
                                 "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id")
    total = mixed.agg(F.sum("size")).first()[0]
    sources = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                          F.first("source_size").alias("size")).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * total)
    assert all(r["target"] <= 2 * r["size"] and abs(r["taken"] - r["target"]) <= 9 for r in sources)
    assert mixed.where("taken > 2 * size").isEmpty()
    assert sorted(mixed.collect()) == sorted(source_mix.mix_sources(docs).join(
        docs.select("doc_id", "source"), "doc_id").collect())


def test_important_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a b c' AS text", "'s' || id % 3 AS source")
    mixed = source_mix.mix_sources(docs, F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1), share=0.3)
    taken = {r["odd"]: r["n"] for r in mixed.groupBy((F.col("doc_id") % 2).alias("odd"))
             .agg(F.sum("copies").alias("n")).collect()}
    assert taken[0] > 2 * taken[1]


def test_copies_follow_importance_up_to_the_limit(spark):
    """The mix equals a plain search for the level at which expected copies meet the target."""
    weights = [0.25, 1.0, 4.0, 16.0]
    docs = spark.range(8000).selectExpr("id AS doc_id", "'a b c' AS text", "'s' AS source",
                                        "element_at(array(0.25D, 1D, 4D, 16D), int(id % 4) + 1) AS w")
    mixed = source_mix.mix_sources(docs, F.col("w"), share=1.2)
    got = {r[0]: r[1] for r in mixed.join(docs, "doc_id").groupBy("w").agg(F.avg("copies")).collect()}
    low, high = 0.0, 100.0
    for _ in range(60):
        level = (low + high) / 2
        enough = sum(min(2, level * w) for w in weights) >= 1.2 * len(weights)
        low, high = (low, level) if enough else (level, high)
    assert all(abs(got[w] - min(2, high * w)) < 0.05 for w in weights), got
    assert abs(mixed.agg(F.sum("taken")).first()[0] - 1.2 * 24000) <= 3


def test_longer_documents_are_drawn_more_often(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', IF(id % 2 = 0, 2, 200)) AS text", "'s' AS source")
    mixed = source_mix.mix_sources(docs, share=0.4)
    short, long_ = (mixed.where(F.col("size") == n).agg(F.avg("copies")).first()[0] for n in (2, 200))
    assert long_ > 2 * short > 0


def test_language_filter_tells_languages_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ("ka", "lo", "mi"), "bb": ("str", "unt", "ech"), "cc": ("é", "ou", "ais")}
    rows = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(20)))
            for lang, s in syllables.items() for _ in range(30)]
    model = language_id.train(spark.createDataFrame(rows[::2] + [(None, "ka")], "lang string, text string"))
    odd = [("und", None), ("und", ""), ("und", "12 ?!")]
    got = language_id.identify(spark.createDataFrame(rows[1::2] + odd, "lang string, text string"),
                               model, F.col("lang"))
    assert got.where("lang <> lang_pred or score < 0 or score > 1").isEmpty()


def test_toxic_sentence_is_found_from_document_labels(spark):
    rng = random.Random(4)
    clean = [". ".join(" ".join(_word(rng) for _ in range(6)) for _ in range(5)) for _ in range(200)]
    # "vilewort" is made up and stands for an insult.
    toxic = [f"{t}. {_word(rng)} vilewort{_word(rng)} {_word(rng)}. {t[:30]}" for t in clean[:100]]
    rows = [(i, t, int(i < 80)) for i, t in enumerate(toxic[:80] + clean[100:180])] + [(-1, None, 1), (-2, "", 0)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(known.drop("toxic"), known.drop("text"))
    assert all(model.score(t) >= 0.5 for t in toxic[80:]) and all(model.score(t) < 0.5 for t in clean[180:])
    worst = max(model.sentence_scores(toxic[90]), key=lambda s: s[2])
    assert "vilewort" in worst[1]
    assert model.score("") == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.find_repeats(empty).isEmpty()
    assert simhash.group_near_duplicates(empty).isEmpty()
    assert winnowing.compare_with_edits(empty).isEmpty()
    assert source_mix.mix_sources(empty).isEmpty()
    assert language_id.identify(empty, language_id.train(empty), F.col("doc_id")).isEmpty()
    unlabelled = toxicity.train(empty, empty.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_texts(empty, unlabelled, F.col("doc_id")).isEmpty()


def test_words_of_some_documents_are_gone_before_the_next_are_read():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3000, "text": ["one two, three"] * 3000})
    seen = []

    def work(words):
        assert all(s() is None for s in seen)
        seen.append(weakref.ref(words))
        return pa.RecordBatch.from_pydict({"n": [len(words.words.ids)]})

    found = [b.column("n")[0].as_py() for b in phrases._by_slice(work, iter([batch]))]
    assert sum(found) == 9000 and len(found) > 1
