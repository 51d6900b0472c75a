"""The whole pipeline, stage by stage, on made-up documents with known faults."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "All rights reserved by the makers of this site"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents that each stage leaves, and what packing returns."""
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(400)] for lang, letters in
             (("en", "etaoinshrdlu"), ("fr", "éèàçqvxjzbyo"))}
    rows = []
    for i in range(240):
        lang = "en" if i % 3 else "fr"
        lines = [" ".join(draw.choices(words[lang], k=60)) + "." for _ in range(4)]
        rows.append([i, "\n".join([*lines, NOTICE] if i % 8 == 0 else lines), lang, "site"])
    rows.append([900, rows[5][1].replace(".", "!", 1), "en", "site"])  # a near copy
    rows.append([901, rows[7][1], "en", "other"])  # an exact copy
    rows += [[902, None, "en", "site"], [903, "", None, None], [904, "1 2 3 " * 40, "en", "site"], [905, "short", "en", "site"]]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found, left = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, folder).cache()
        found[name] = left
    return docs, found, folder


def ids(df):
    return {r.doc_id for r in df.select("doc_id").distinct().collect()}


def test_each_stage_takes_effect(stages):
    docs, found, _ = stages
    quality, language, lines, copies, packed = found.values()
    for left in (quality, language, lines, copies):
        assert left.schema.names == docs.schema.names
    assert not {902, 903, 904, 905} & ids(quality)
    assert len(ids(quality) & set(range(240))) > 200
    assert len(ids(language)) >= 0.95 * len(ids(quality))
    assert ids(lines) == ids(language)
    assert not lines.filter(lines.text.contains(NOTICE)).count() and language.filter(language.text.contains(NOTICE)).count()
    assert ids(copies) == ids(lines) - {900, 901}
    assert ids(packed) == ids(copies)


def test_run_gives_the_last_stage(spark, stages):
    _, found, folder = stages
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == found["packing"].columns
    assert packed.count() >= len(ids(packed)) == len(ids(found["packing"]))
