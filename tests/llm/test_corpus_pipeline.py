import os

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, small_dir), f"test-{name}")
        assert after.columns == docs.columns and 0 < after.count() <= before, name
        docs, before = after, after.count()
    name, stage = corpus_pipeline.STAGES[-1]
    assert stage(spark, docs, small_dir).count() == before
