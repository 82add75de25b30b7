import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ordermart.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_plan(demand):
    capacity = len(demand) - 1
    chosen = packing.plan(demand, rounds=60)
    got = np.zeros_like(demand)
    for configuration, times in chosen:
        assert sum(configuration) <= capacity and times > 0
        np.add.at(got, list(configuration), times)
    assert (got == demand).all()
    return sum(times for _, times in chosen)


def test_plans_cover_every_item_with_little_waste():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 20_000):
        lengths = np.clip(rng.lognormal(3.5, 1, n).astype(int), 1, 200)
        used = check_plan(np.bincount(lengths, minlength=201))
        assert used <= 1.01 * lengths.sum() / 200 + 1
    halves = np.zeros(101, np.int64)
    halves[[51, 49]] = 1000, 1000
    assert check_plan(halves) == 1000


def test_pieces_are_placed_without_gaps(texts):
    values = [None, "", "a b c", "same text here", "same text here", "word " * 700, "x y " * 300] \
        + [f"text number {i} " * (i % 9) for i in range(60)]
    docs = texts(values).withColumnRenamed("source", "length")
    packed = packing.pack_documents(docs, FILE, capacity=64, keep_ids=True)
    rows = packed.collect()
    plain = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in enumerate(values):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert all(r.length == 64 for r in pieces[1:])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-total // 64) + 1
    whole = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in whole) == 4 * total


def test_an_empty_table_needs_no_sequence(texts):
    assert packing.pack_documents(texts(["x"]).limit(0), FILE).count() == 0
