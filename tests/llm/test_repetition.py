import random
import re

from ordermart.llm.repetition import drop_repetitive, score_documents


def brute(text, min_repeat=8):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(w)

    def repeats(size):
        seen = {}
        for i in range(n - size + 1):
            seen.setdefault(tuple(w[i:i + size]), []).append(i)
        return [i for at in seen.values() if len(at) > 1 for i in at]
    longest = next((k for k in range(n, 0, -1) if repeats(k)), 0)
    cover = {j for i in repeats(3) for j in range(i, i + 3)}
    long = {j for k in range(min_repeat, longest + 1) for i in repeats(k) for j in range(i, i + k)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (n, sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(cover), len(long), longest)


def test_counts_equal_brute_force(texts):
    rng = random.Random(1)
    values = [None, "", "  \n ", "a", "a a a a a a a a a a a a", "é ü # $x\nb\n\nb\n b", "x\n" * 30]
    for _ in range(60):
        kinds = rng.choice([2, 5, 60])
        part = [rng.choice("abcdefghij") * rng.randint(1, 3) + str(rng.randrange(kinds)) for _ in range(rng.randint(1, 50))]
        values.append(rng.choice([" ", "\n", "  "]).join(part + part[: rng.randint(0, 30)]))
    values += values[-3:]
    rows = score_documents(texts(values)).select("doc_id", "repetition.*").collect()
    assert len(rows) == len(values)
    for r in rows:
        assert tuple(r)[1:8] == brute(values[r.doc_id]), values[r.doc_id]


def test_repetitive_texts_go_and_prose_stays(texts, spark):
    rng = random.Random(2)
    prose = " ".join(f"w{rng.randrange(5000)}" for _ in range(400))
    passage = " ".join(f"p{i}" for i in range(60))
    docs = texts([prose, prose, "spam " * 300, f"{passage} {prose[:60]} {passage}", "too short", None])
    kept = drop_repetitive(docs.withColumnRenamed("lang", "_repetition"))
    assert kept.columns == ["doc_id", "text", "_repetition", "source", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert drop_repetitive(docs.limit(0)).count() == 0
