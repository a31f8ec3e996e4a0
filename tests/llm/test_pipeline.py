"""The stages over a small table: what each keeps, and that its decisions take effect."""

import corpus_pipeline
from tagpulse.llm import secrets, simhash


def test_stages_keep_columns_and_act(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, out = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{name}")
        docs = out[name] = spark.read.parquet(f"{tmp_path}/{name}")
    assert [out[name].columns for name, _ in corpus_pipeline.STAGES[:-1]] == [columns] * 4
    ids = {name: {r.doc_id for r in out[name].select("doc_id").collect()} for name in out}
    assert ids["packing"] == ids["secrets"] == ids["benchmark"] <= ids["near_copies"] <= ids["language"]
    assert len(ids["benchmark"]) > 100
    kept = simhash.near_duplicates(out["near_copies"])
    assert kept.where("doc_id != component_id").count() == 0
    assert secrets.scan(out["benchmark"]).where("size(secrets) > 0").count() > 0
    assert secrets.scan(out["secrets"]).where("size(secrets) > 0").count() == 0
    assert out["secrets"].where("n_chars != length(text)").count() == 0


def test_the_whole_run_places_every_kept_document(spark, small):
    rows = corpus_pipeline.run(spark, small)
    assert rows.select("doc_id").distinct().count() > 100
    assert rows.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
