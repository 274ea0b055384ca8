"""Token counts, binary records and packing, against the tokenizer libraries and exact round trips.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from batchflow.llm import cutting_stock, packing, token_counts, token_records
from batchflow.llm.byte_bpe import ByteBpe

SCHEMA = "doc_id long, text string, n_tokens long, start long"  # columns that clash with those of the results

ODD_TEXTS = ["", None, " ", "one", "two  spaces   three\n\n\tend ", "it's 1234 naïve Ünïcödé 日本語 🙂🙂", "<|endoftext|> inside", "x" * 5000,
             "tail<|endoftext|>", "word " * 3000, "a▁b", " nb​sp"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def odd_docs(spark):
    rows = [(i, t, 0, 0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_chunked_counts_equal_whole_counts(folder):
    model = os.path.join(folder, "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(1)
    pieces = ["the", "straße", "日本語", "🙂", "  ", "\n", "abcabcabc" * 9, "zq", "don't", "1234567", "    ", "ö"]
    for chunk, overlap in ((40, 8), (200, 3), (1000, 64)):
        counter = token_counts.ChunkedCounter(model, chunk, overlap)
        for _ in range(60):
            text = "".join(rng.choice(pieces) + rng.choice(["", " ", " ", "."]) for _ in range(rng.randint(1, 400)))
            assert counter.counts([text]) == [len(whole.encode(text))]


def test_token_counts(spark, folder):
    model = os.path.join(folder, "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = odd_docs(spark)
    got = token_counts.token_counts(docs.union(docs), model, limit=100).collect()
    assert len(got) == 2 * len(ODD_TEXTS)
    for r in got:
        text = ODD_TEXTS[r.doc_id] or ""
        n = len(whole.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)
    assert token_counts.token_counts(docs.limit(0), model).collect() == []


def test_encoder_equals_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    encoder, library = ByteBpe(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(chr(rng.choice([rng.randint(9, 126), rng.randint(160, 0x2FFF)])) for _ in range(80)) for _ in range(200)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_records_round_trip(spark, folder, scratch):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs(spark).repartition(3)
    index = token_records.write_records(spark, docs, path, scratch, end_id=0)
    got = sorted(token_records.read_records(index.orderBy("start"), scratch).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, bytes(row.ids)) == (start, ids.tobytes())
        start += len(ids)
    assert token_records.record_digests(spark, docs.limit(0), path).collect() == []


def test_damaged_record_is_refused():
    record = token_records.frame(b"some payload")
    assert token_records.unframe(record) == b"some payload"
    for damaged in (record[:-1], b"\x00" + record[1:], record[:14] + b"X" + record[15:]):
        with pytest.raises(ValueError):
            token_records.unframe(damaged)


def test_patterns_fit_and_place_no_item_twice():
    rng = np.random.default_rng(4)
    sizes, counts = np.unique(rng.integers(1, 65, 3000), return_counts=True)
    demand = dict(zip(sizes.tolist(), counts.tolist()))
    patterns = cutting_stock.bin_patterns(demand, 64)
    used = defaultdict(int)
    for times, pattern in patterns:
        assert sum(s * k for s, k in pattern.items()) <= 64
        for s, k in pattern.items():
            used[s] += times * k
    assert all(used[s] <= demand[s] for s in used) and sum(used.values()) > 0.9 * 3000
    assert sum(t for t, _ in patterns) <= 1.01 * sum(s * n for s, n in demand.items()) / 64 + 1
    assert cutting_stock.bin_patterns({}, 64) == []


def test_best_pattern_equals_brute_force():
    worth, sizes = np.array([0.21, 0.5, 0.74]), np.array([3, 7, 10])
    best = max(a * 0.21 + b * 0.5 + c * 0.74 for a in range(9) for b in range(4) for c in range(3) if 3 * a + 7 * b + 10 * c <= 25)
    value, pattern = cutting_stock.best_pattern(worth, sizes, 25)
    assert abs(value - best) < 1e-9 and pattern @ sizes <= 25 and abs(pattern @ worth - best) < 1e-9


def test_packing_covers_every_id_once(spark, folder, tiny):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    odd = odd_docs(spark).selectExpr("-1 - doc_id as doc_id", "text")
    docs = docs.union(odd)
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in docs.collect()}
    found = packing.pack_documents(spark, docs, path, capacity=256)
    pieces = found.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for key, whole in [(by_doc[d], len(x)) for d, x in ids.items()] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(key):
            assert start == at and length > 0
            at += length
        assert at == whole if whole else at <= 256
    total = sum(map(len, ids.values()))
    assert len(by_sequence) <= 1.03 * total / 256 + 1
    for row in packing.sequence_ids(docs, found, path, capacity=256).limit(20).collect():
        assert len(row.ids) == 256 or len(row.ids).bit_count() == 1


def test_packing_repeated_rows_and_empty_table(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "same text again"), (1, "same text again"), (1, "other"), (None, None)], "doc_id long, text string")
    pieces = packing.pack_documents(spark, docs, path, capacity=4).collect()
    assert len({p.item for p in pieces}) == 4
    assert sum(p.length for p in pieces) == sum({p.item: p.doc_tokens for p in pieces}.values())
    assert all(p.ids_crc32 is not None for p in pieces)
    assert packing.pack_documents(spark, docs.limit(0), path).collect() == []


def test_record_folders_on_other_stores(spark):
    assert token_records.shared_uri(spark, "s3a://bucket/records") == "s3://bucket/records"
    assert token_records.shared_uri(spark, "hdfs://node/records") == "hdfs://node/records"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://node:8020")
    try:
        assert token_records.shared_uri(spark, "/records") == "hdfs://node:8020/records"
    finally:
        conf.set("fs.defaultFS", before)
