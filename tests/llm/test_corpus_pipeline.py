"""The corpus pipeline on documents made up here: good prose, noise, copies and odd rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(rng, n):
    return ". ".join(" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(n)) + "."


def noise(rng, n):
    return " ".join("".join(rng.choices("#$%&*{}0123456789", k=rng.randint(1, 14))) for _ in range(12 * n))


def stages(spark, folder):
    """The doc_ids that each stage hands on."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        out = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    return kept, docs


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    good = [prose(rng, 12) for _ in range(60)]
    bad = [noise(rng, 12) for _ in range(60)]
    near = good[0].replace(good[0].split()[40], "changed", 1)
    texts = good + bad + [good[1].upper(), near]
    rows = [(i, text, "xx", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows.append((500, good[2], None, None, None))
    write(spark, str(tmp_path), rows, [(i, int(i < 60), 0) for i in range(120)])

    (quality, exact, distinct, mixed, tokens), docs = stages(spark, str(tmp_path))
    assert set(quality) == {*range(60), 120, 121, 500}
    assert set(exact) == set(quality) - {1, 2}  # the largest id stays
    assert len(distinct) == 60 and len({0, 121} & set(distinct)) == 1
    assert mixed and set(mixed) <= set(distinct)
    assert sorted(tokens) == sorted(mixed) and docs.columns == ["doc_id", "tokens"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(tokens)


def test_no_documents(spark, tmp_path):
    write(spark, str(tmp_path), [], [(1, 1, 0), (2, 0, 0)])
    assert stages(spark, str(tmp_path))[0] == [[], [], [], [], []]
