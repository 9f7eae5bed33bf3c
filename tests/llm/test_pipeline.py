"""Every stage of the corpus pipeline on made-up rows, among them null and repeated doc_ids and texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

QUESTION = "A train leaves the old station at nine in the morning and reaches the far coast after seven hours how fast is it"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(8)
    plain = [" ".join(draw.choices([f"word{i}" for i in range(300)], k=40)) for _ in range(300)]
    rows = [(i, t + (" vileword" if i % 8 == 0 else "")) for i, t in enumerate(plain)]
    rows += [(None, plain[1]), (1, plain[1]), (2, plain[3]), (None, "Note " + QUESTION), (5, QUESTION), (None, None), (900, None), (901, ""), (902, "mail to a.b@c.de now")]
    spark.createDataFrame([(i, t, 0, "web") for i, t in rows], "doc_id long, text string, n_chars int, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, plain


def texts(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_filters_judge_every_row_by_its_text(spark, tables):
    folder, plain = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, folder)
    assert texts(clean) == texts(docs.where("text is null or text not like '%vileword%'"))
    single = pipeline.drop_near_copies(spark, clean, folder)
    kept = texts(single)
    assert single.columns == docs.columns
    assert [i for i, t in kept if t == plain[1]] == [1] and [i for i, t in kept if t == plain[3]] == [2] and (2, plain[2]) in kept
    assert {(None, None), (900, None), (901, "")} <= set(kept)
    # (5, question) shares its doc_id with a clean text.
    rest = texts(pipeline.drop_leaks(spark, clean, folder))
    assert (5, plain[5]) in rest and not any(QUESTION in (t or "") for _, t in rest) and len(rest) == clean.count() - 2


def test_whole_run(spark, tables):
    folder, _ = tables
    found = pipeline.run(spark, folder)
    assert found.count() > 0 and found.where("doc_id = 902").count() == 1
    redacted = pipeline.redact(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert redacted.where("doc_id = 902").first().text == "mail to <email> now" and redacted.where(F.length("text") != F.col("n_chars")).count() == 0


def test_stages_take_empty_tables(spark, tables):
    folder, _ = tables
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
