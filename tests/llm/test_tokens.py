import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ballotlake.llm import jobs
from ballotlake.llm.packing import pack_documents, plan_sequences
from ballotlake.llm.perfect_hash import PerfectHash
from ballotlake.llm.token_store import read_token_store, write_token_store
from ballotlake.llm.tokens import Encoder, default_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(default_tokenizer())
    t.encode_special_tokens = True
    return t


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_ids_equal_those_of_whole_texts(tokenizer):
    parts = ["a", "B", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "é", "1", "'s", "'", "!", "<|endoftext|>", "日", "\r\n", "​", "😀", "×", "д", "ab", "́"]
    pick = random.Random(2)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(5000)] + [None, "", "x" * 100_000, "word " * 50_000]
    got = []
    for ids, offsets in Encoder(default_tokenizer(), limit=300).documents(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert got == [whole(tokenizer, t) for t in texts]


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**64, 50_000, dtype=np.uint64))
    index = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(index.slots(keys)) == list(range(keys.size))
    assert PerfectHash.build(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]
    with pytest.raises(ValueError):
        PerfectHash.build(keys[[0, 0]])


def best_fit_decreasing(counts, capacity):
    room = [0] * (capacity + 1)
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            gap = next((g for g in range(length, capacity) if room[g]), capacity)
            room[gap] -= gap < capacity
            room[gap - length] += 1
    return sum(room)


def test_plan_uses_every_piece_and_fills_exact_gaps():
    assert plan_sequences({6: 2, 4: 2}, 10) == [([6, 4], 2)]
    assert plan_sequences({6: 1, 3: 1, 1: 1}, 10) == [([6, 3, 1], 1)]
    assert plan_sequences({5: 1, 2: 2, 1: 1}, 10) == [([5, 2, 2, 1], 1)]
    assert plan_sequences({7: 1, 2: 1}, 10) == [([7, 2], 1)]
    pick = random.Random(5)
    for _ in range(20):
        counts = {pick.randint(1, 64): pick.randint(1, 1000) for _ in range(40)}
        plan = plan_sequences(counts, 64)
        used = dict.fromkeys(counts, 0)
        for pattern, times in plan:
            assert times > 0 and sum(pattern) <= 64
            for length in pattern:
                used[length] += times
        assert used == counts
        assert sum(times for _, times in plan) <= 1.005 * best_fit_decreasing(counts, 64) + 1


def check_packing(rows, docs, tokenizer, capacity):
    by_doc, sequences = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert by_doc.keys() == docs.keys()
    for doc_id, text in docs.items():
        ids, at = whole(tokenizer, text), 0
        for n, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at)
            assert r["length"] == capacity or n == 0
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
        assert len(ids) > capacity or len(by_doc[doc_id]) == 1
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= capacity
    return len(sequences)


def test_packing(spark, data_dir, tokenizer):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        docs = {r["doc_id"]: r["text"] for r in jobs.documents(spark, root).collect()}
        n = check_packing(jobs.packed_sequences(spark, root).collect(), docs, tokenizer, 1024)
        assert n <= 1.05 * sum(len(whole(tokenizer, t)) for t in docs.values()) / 1024 + 1


def test_packing_of_odd_rows(spark, tokenizer):
    rows = [(1, "x y z", 1), (1, "x y z", 1), (None, None, 2), (2, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_documents(df, default_tokenizer(), capacity=3, keep_ids=True).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 1, 1, 1, 1, 2]
    assert sum(r["length"] for r in got) == 10 and len({(r["sequence_id"], r["offset"]) for r in got}) == 6
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in got)
    assert pack_documents(df.limit(0), default_tokenizer()).count() == 0


def test_token_store(spark, tokenizer, scratch):
    pick = random.Random(6)
    docs = {pick.randint(-(10**9), 10**12): " ".join(pick.choices(["one", "two,", "drei", "\n"], k=pick.randint(0, 60))) for _ in range(400)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    write_token_store(df, f"{scratch}/store", default_tokenizer(), shard_tokens=500)
    at = 0
    for r, key in zip(read_token_store(spark, f"{scratch}/store").orderBy("start").collect(), sorted(docs)):
        ids = whole(tokenizer, docs[key])
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (key, at, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["ids_crc32"] == zlib.crc32(r["ids"])
        at += len(ids)
    some = sorted(docs)[5::90]
    found = read_token_store(spark, f"{scratch}/store", doc_ids=[*some, 5, 10**13]).collect()
    assert sorted(r["doc_id"] for r in found) == some


def test_token_store_of_odd_rows(spark, scratch):
    df = spark.createDataFrame([(None, "a"), (None, None), (3, "b c"), (3, "b c"), (4, "d")], "doc_id long, text string")
    write_token_store(df, f"{scratch}/odd", default_tokenizer())
    got = read_token_store(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 1), (None, 1, 2), (3, 3, 3), (3, 6, 3), (4, 9, 2)]
    write_token_store(df.limit(0), f"{scratch}/none", default_tokenizer())
    assert read_token_store(spark, f"{scratch}/none").count() == 0


def test_token_store_job(spark, data_dir, tokenizer):
    root, at = os.path.join(data_dir, "odd"), 0
    docs = {r["doc_id"]: r["text"] for r in jobs.documents(spark, root).collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.token_store(spark, root).collect()}
    for key in sorted(docs):
        ids = whole(tokenizer, docs[key])
        assert got[key] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert len(got) == len(docs)


def test_thousands_of_documents_are_looked_up(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(0, 8000, 2)], "doc_id long, text string")
    write_token_store(docs, f"{scratch}/store", default_tokenizer())
    wanted = range(1000, 4000)
    assert sorted(r["doc_id"] for r in read_token_store(spark, f"{scratch}/store", doc_ids=wanted).collect()) == list(range(1000, 4000, 2))
    assert read_token_store(spark, f"{scratch}/store", doc_ids=[]).isEmpty()
