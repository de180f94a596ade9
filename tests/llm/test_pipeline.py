"""Stages of the corpus pipeline on rows that their doc_id does not tell apart."""

import os

import corpus_pipeline
from stratafactor.session import materialize, read_table


def test_copies_go_whatever_their_doc_id(spark):
    # made-up rows: no doc_id, a row given twice, and one doc_id for two texts
    words = " ".join(f"word{k}" for k in range(60))
    rows = [(None, "one text"), (None, "one text"), (1, "twice"), (1, "twice"), (2, "shared"), (2, "own"), (3, "shared")]
    rows += [(None, words), (None, words + " more"), (4, words + " again"), (4, "a text that nothing else is like")]
    docs = materialize(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        docs = materialize(stage(spark, docs, ""), "stage")
    texts = sorted(r.text for r in docs.collect())
    near = [t for t in texts if t.startswith("word0")]
    assert len(near) == 1
    assert [t for t in texts if t not in near] == ["a text that nothing else is like", "one text", "own", "shared", "twice"]


def test_all_stages_on_odd_and_empty_tables(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name in ("documents", "labels"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    packed = corpus_pipeline.run(spark, odd).toPandas()
    assert 0 < packed.doc_id.nunique() <= read_table(spark, odd, "documents").count()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
