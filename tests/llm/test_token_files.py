import os
import random
import uuid

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from ordermart.llm import token_files
from ordermart.llm.text_arrays import text_chunks
from ordermart.llm.token_ids import encoder

import pyarrow as pa

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", " a", "a  b", "a <|endoftext|> b", "é à ü", "don't 's x", "a\n b\n\n c ",
       "日本 語", "same", "same", "word " * 3000]


def test_cached_pieces_give_the_ids_of_whole_texts():
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("ab é'\n 1.<\t日 ") for _ in range(rng.randint(0, 40))) for _ in range(500)]
    plain = Tokenizer.from_file(FILE)
    for size in (50, 1 << 20):
        for chunk in text_chunks(pa.array(texts), size):
            ids, counts = encoder(FILE).encode(chunk)
            for i, part in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                text = texts[chunk.first_row + i] or ""
                assert part.tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("sequence_bytes", [100, 1 << 25])
def test_round_trip(texts, spark, scratch_dir, sequence_bytes):
    docs = texts(ODD).withColumnRenamed("lang", "ids").withColumnRenamed("source", "value")
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, FILE, sequence_bytes=sequence_bytes)
    plain = Tokenizer.from_file(FILE)
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(ODD)}
    rows = token_files.read_token_files(spark, path).join(token_files.file_starts(spark, path), "file").collect()
    assert len(rows) == len(ODD)
    at = 0
    for r in sorted(rows, key=lambda r: r.doc_id):
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id]
        assert r.file_start + r.start_in_file == at
        at += len(expected[r.doc_id])
    chosen = token_files.read_token_files(spark, path, [3, 9]).collect()
    assert sorted(r.doc_id for r in chosen) == [3, 9]
    # any zstandard reader gets the plain run of ids
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    ids = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f"{path}/{f}", "rb"), read_across_frames=True).read()
                   for f in files)
    assert np.frombuffer(ids, "<u2").tolist() == [i for k in sorted(expected) for i in expected[k]]


def test_damage_is_noticed_and_an_empty_table_is_fine(texts, spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_token_files(texts(["some words here"]), path, FILE)
    file = next(f for f in os.listdir(path) if f.startswith("part-") and os.path.getsize(f"{path}/{f}"))
    content = bytearray(open(f"{path}/{file}", "rb").read())
    part = token_files.sequences(bytes(content))[0]
    content[int(part.frame_ends[0]) - 1] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.sequences(bytes(content))[0].read(0)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_token_files(texts(["x"]).limit(0), path, FILE)
    assert token_files.read_token_files(spark, path).count() == 0
