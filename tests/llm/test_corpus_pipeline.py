import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, texts, scratch_dir):
    rng = random.Random(12)

    def prose(n=150):
        return " ".join(f"{rng.choice('abcdefg')}{rng.randrange(9000)}" for _ in range(n))
    question = prose(30)
    base = [prose() for _ in range(40)]
    near = base[0].split()
    near[75] = "changed"
    values = [f"Shared menu line\n{t}" for t in base] + [" ".join(near), base[1], f"{prose()} {question}"]
    values += ["too short", None, "spam " * 200]
    texts(values).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert set(seen[0]) == set(range(43))
    assert seen[1] == {i: t.replace("Shared menu line\n", "") for i, t in seen[0].items()}
    assert set(seen[2]) == {*range(40), 42}
    assert set(seen[3]) == set(range(40))
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(range(40))


def test_short_pages_with_a_long_menu_all_stay(spark, texts):
    rng = random.Random(3)
    menu = "\n".join(" ".join(f"m{rng.randrange(9000)}" for _ in range(20)) for _ in range(10))
    own = [" ".join(f"w{rng.randrange(9000)}" for _ in range(25)) for _ in range(200)]
    docs = texts([f"{menu}\n{t}" for t in own])
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(own))
