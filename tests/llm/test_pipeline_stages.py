"""Order and repeated ids in the corpus pipeline, on made-up documents."""

import corpus_pipeline
from readerlens.llm.storage import in_written_order

COLUMNS = "doc_id long, text string, source string, n_chars long"


def test_steps_rise_with_the_place_in_the_mix(spark, tmp_path):
    """Later files are larger, so Spark reads them first."""
    rows = [(i, f"word{i} " * (1 + i), "a", None) for i in range(1200)]
    path = f"{tmp_path}/mix"
    spark.createDataFrame(rows, COLUMNS).repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    docs = spark.read.parquet(path)
    assert [r.doc_id for r in docs.collect()] != list(range(1200))
    assert [r.doc_id for r in in_written_order(docs).collect()] == list(range(1200))
    steps = corpus_pipeline.pack(spark, docs, str(tmp_path)).selectExpr("step_id >> 40 as task", "doc_id").groupBy("task").agg(
        {"doc_id": "min", "task": "count"}).orderBy("task").collect()
    firsts = [r["min(doc_id)"] for r in steps]
    assert len(firsts) > 1 and firsts == sorted(firsts)


def test_rows_that_share_an_id_are_told_apart(spark, tmp_path):
    """Of a row loaded twice one stays; different texts with one id both stay whole."""
    def text(i):
        return " ".join(f"w{i}x{k}" for k in range(60))

    rows = [(1, text(1), "a", None), (1, text(1), "a", None), (1, text(2), "a", None), (2, text(2), "b", None),
            (3, text(3), "b", None), (3, text(4) + " " + text(3), "b", None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted({(r[0], r[1]) for r in rows if r[0] != 2})
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeated_passages(spark, kept, str(tmp_path)).collect()}
    assert {(1, text(1)), (1, text(2))} <= cut and len(cut) == 4
    assert sum(len(t) for i, t in cut if i == 3) < len(text(4)) + len(text(3)) + 10
    mixed = corpus_pipeline.mix(spark, kept, str(tmp_path)).collect()
    assert {r.text for r in mixed} and all(any(t.startswith(r.text) for _, t, *_ in rows) for r in mixed)
