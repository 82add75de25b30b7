"""The corpus jobs over whole stored tables, each against a plain Python version of its result."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from ordermart.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def windows(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts_by_id(spark, odd):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def rows(df, columns):
    found = {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns.split()).collect()}
    return found


def same(got, expected):
    assert len(got) == len(expected)
    assert {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v} == {}


def test_similar_documents(spark, odd, texts_by_id):
    sets, holders = {}, defaultdict(list)
    for d, text in texts_by_id.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[d] = set(windows(words, 5)) or ({tuple(words)} if words else set())
        for shingle in sets[d]:
            holders[shingle].append(d)
    group = {d: d for d in sets}

    def first(d):
        while group[d] != d:
            d = group[d]
        return d

    for d, own in sets.items():
        for other, shared in Counter(o for s in own for o in holders[s] if o < d).items():
            if 100 * shared >= 75 * (len(own) + len(sets[other]) - shared):
                a, b = sorted((first(d), first(other)))
                group[b] = a
    same(rows(jobs.similar_documents(spark, odd), "n_shingles component_id"), {d: (len(sets[d]), first(d)) for d in sets})


def test_benchmark_contamination(spark, odd, texts_by_id):
    items = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = terms(r.text)
        for w in windows(words, 13) or ([tuple(words)] if words else []):
            items[w].add(str(r.item_id))
    expected = {}
    for d, text in texts_by_id.items():
        words, hit, found = terms(text), set(), set()
        for n in {len(w) for w in items}:
            for at, w in enumerate(windows(words, n)):
                if w in items:
                    hit.update(range(at, at + n))
                    found |= items[w]
        expected[d] = (len(words), len(hit), len(found), digest(",".join(sorted(found))),
                       len(hit) > 0 and 20 * len(hit) >= len(words))
    same(rows(jobs.benchmark_contamination(spark, odd), "n_words n_hit n_items items_sha256 contaminated"), expected)


def test_repetition_quality(spark, odd, texts_by_id):
    expected = {}
    for d, text in texts_by_id.items():
        text = text or ""
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        triples = windows(words, 3)
        often = Counter(triples)
        repeated = {at + k for at, w in enumerate(triples) if often[w] > 1 for k in range(3)}
        expected[d] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                       sum(n - 1 for n in lines.values()), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    df = jobs.repetition_quality(spark, odd)
    same(rows(df, "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"), expected)
    assert df.where("base_failed AND kept").isEmpty()


def test_licence_labels(spark, odd, texts_by_id):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for d, text in texts_by_id.items():
        words = terms(text)
        places = [(at, phrases[w]) for n in (2, 3) for at, w in enumerate(windows(words, n)) if w in phrases]
        starts = [at for at, _ in places]
        expected[d] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                       ",".join(sorted({label for _, label in places})))
    df = jobs.licence_labels(spark, odd)
    same(rows(df, "n_words n_base first_word last_word base_labels"), expected)
    for r in df.collect():
        labels = r.labels.split(",") if r.labels else []
        assert labels == sorted(set(labels)) and set(filter(None, r.base_labels.split(","))) <= set(labels)
        assert 0 <= r.score <= 1


def test_secret_spans(spark, odd, texts_by_id):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    expected = {}
    for d, text in texts_by_id.items():
        text = text or ""
        kinds = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((start, k, end) for k, found in enumerate(kinds) for start, end in found)
        listed = [f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in spans]
        expected[d] = (*map(len, kinds), digest(",".join(listed)))
    df = jobs.secret_spans(spark, odd)
    same(rows(df, "n_assign n_access n_hex base_sha256"), expected)
    for r in df.collect():
        base = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert digest(",".join(base)) == r.base_sha256


def test_passages_removed(spark, odd, texts_by_id):
    words = {d: WORD.findall(text or "") for d, text in texts_by_id.items()}
    often = Counter(hash(w) for ws in words.values() for w in windows(ws, 35))
    expected = {}
    for d, ws in words.items():
        gone = {at + k for at, w in enumerate(windows(ws, 35)) if often[hash(w)] > 1 for k in range(35)}
        expected[d] = (len(ws), len(gone), digest(" ".join(w for at, w in enumerate(ws) if at not in gone)))
    same(rows(jobs.passages_removed(spark, odd), "n_words n_removed kept_sha256"), expected)


@pytest.fixture(scope="module")
def token_bytes(texts_by_id):
    """The ids of each document with its end, four bytes each."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    order = sorted(texts_by_id)
    encoded = tokenizer.encode_batch([texts_by_id[d] or "" for d in order], add_special_tokens=False)
    return {d: b"".join(i.to_bytes(4, "little") for i in [*e.ids, 0]) for d, e in zip(order, encoded)}


def test_token_id_files(spark, odd, token_bytes):
    expected, start = {}, 0
    for d, ids in token_bytes.items():
        expected[d] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    same(rows(jobs.token_id_files(spark, odd), "start n_tokens ids_crc32"), expected)


def test_packed_sequences(spark, odd, token_bytes):
    packed = sorted(jobs.packed_sequences(spark, odd).collect(), key=lambda r: (r.doc_id, r.piece))
    assert {r.doc_id for r in packed} == set(token_bytes)
    for d, pieces in groupby(packed, key=lambda r: r.doc_id):
        at = 0
        for n, r in enumerate(pieces):
            assert (r.piece, r.start) == (n, at) and r.length <= 2048 and (n == 0 or r.length == 2048)
            assert r.ids_crc32 == zlib.crc32(token_bytes[d][4 * at:4 * (at + r.length)])
            at += r.length
        assert 4 * at == len(token_bytes[d]) and n + 1 == -(-at // 2048)
    sequences = sorted(packed, key=lambda r: (r.sequence_id, r.offset))
    for _, pieces in groupby(sequences, key=lambda r: r.sequence_id):
        at = 0
        for r in pieces:
            assert r.offset == at
            at += r.length
        assert at <= 2048
    least = -(-sum(r.length for r in packed) // 2048)
    assert len({r.sequence_id for r in packed}) <= 1.02 * least + 1
