import random
import re

from ordermart.llm.licences import NOTICES, PHRASES, find_licences, labels


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_all_places_of_the_phrases(texts):
    rng = random.Random(9)
    parts = ["CC", "by", "cc-BY", "General", "public", "license", "GENERAL public License", "all rights", "reserved",
             "All  rights\nreserved!", "word", "é", "the", "of"]
    values = [None, "", "...", "cc", "by", "cc by", "CC BY cc by"]
    values += [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    values += ["cc by " * 3000, values[-1]]
    docs = texts(values).withColumnRenamed("lang", "words").withColumnRenamed("source", "row_key")
    rows = find_licences(docs).collect()
    assert len(rows) == len(values)
    for r in rows:
        w = split(values[r.doc_id])
        expected = sorted((k, i) for k, t in enumerate(PHRASES) for i in range(len(w))
                          if w[i:i + len(t.words.split())] == t.words.split())
        assert r.n_words == len(w)
        assert [(p.template, p["at"]) for p in r.places if p.template < len(PHRASES)] == expected


def test_notices_are_labelled(texts):
    filler = " ".join(f"w{i}" for i in range(300))
    cases = {
        f"{filler} Licensed under the Apache License, Version 2.0. {filler}": "apache-2.0",
        f"{filler}\nReleased under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "The license of the public version": "",
        filler: "",
    }
    rows = find_licences(texts(list(cases))).withColumn("labels", labels("places")).collect()
    assert {list(cases)[r.doc_id]: r["labels"] for r in rows} == cases
    assert find_licences(texts(["x"]).limit(0), NOTICES).count() == 0
