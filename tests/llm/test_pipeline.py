import os

import corpus_pipeline
from playpulse.llm.decontamination import find_leaks


def test_every_stage_hands_on_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.5 * docs.count(), name
        if stage is corpus_pipeline.keep_uncontaminated:
            assert find_leaks(spark, kept, benchmark).count() == 0
        assert stage(spark, docs.limit(0), base).count() == 0, name
    assert corpus_pipeline.run(spark, base).agg({"n_tokens": "sum"}).first()[0] > 0
