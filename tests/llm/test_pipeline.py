"""The corpus pipeline over a small table: every stage acts and clean documents survive."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    names, left = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, left, odd_dir))
        assert left.columns == names, name
    assert 0.8 * docs.count() < left.count() < docs.count()
    assert left.where("text rlike '[a-z]@[a-z0-9]+[.]com'").count() == 0


def test_whole_run_packs_what_is_left(spark, odd_dir, tmp_path):
    """Columns named like those that the stages add stay as they are."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr(
        "*", "doc_id as spans", "doc_id as toxicity", "doc_id as n_lines_dropped")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{odd_dir}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, left, str(tmp_path)))
        assert left.where("not (spans = doc_id and toxicity = doc_id and n_lines_dropped = doc_id)").count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in left.select("doc_id").collect()}
    used = {}
    for p in pieces:
        used[p.sequence_id] = used.get(p.sequence_id, 0) + p.length
    assert max(used.values()) == 1024 and sum(used.values()) > 0.95 * 1024 * len(used)
