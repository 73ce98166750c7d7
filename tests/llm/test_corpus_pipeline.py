"""The stages from documents to training sequences on odd rows, each given what the one before it kept."""

import corpus_pipeline as pipeline
from newsflow.llm.tables import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _write(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(4, 0), (5, None), (77, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_on_odd_rows(spark, docs, odd_texts, tmp_path):
    table = docs(odd_texts)
    table = table.union(table.where("doc_id = 4")).union(table.where("doc_id = 5").selectExpr("null", "text", "null", "null", "null", "null", "null"))
    folder = _write(spark, tmp_path, table)
    stages = dict(pipeline.STAGES)

    clean = stored(stages["toxicity"](spark, table, folder), "test")
    assert clean.columns == COLUMNS and clean.count() == len(odd_texts) + 2

    single = stored(stages["near_duplicates"](spark, clean, folder), "test")
    ids = sorted((r.doc_id for r in single.collect()), key=lambda x: (x is None, x))
    # Null text equals empty text, row 7 repeats row 6, and row 4 was there twice.
    assert single.columns == COLUMNS and ids == [0, 2, 3, 4, 5, 6, 8, 9, 10, None]

    mixed = stored(stages["source_mix"](spark, single, folder), "test")
    assert mixed.columns == COLUMNS and {r.doc_id for r in mixed.collect()} <= set(ids)

    used = {}
    pieces = stages["packing"](spark, mixed, folder).collect()
    for p in pieces:
        used[p.sequence_id] = used.get(p.sequence_id, 0) + p.length
    assert max(used.values()) <= 2048 and {p.doc_id for p in pieces} == {r.doc_id for r in mixed.collect()}


def test_empty_table(spark, docs, tmp_path):
    assert pipeline.run(spark, _write(spark, tmp_path, docs(["x"]).limit(0))).collect() == []
