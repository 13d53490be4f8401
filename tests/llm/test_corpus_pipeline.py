import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_stages_run_on_what_is_left(spark, folder, request):
    base = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    done = corpus_pipeline.run(spark, base)
    assert done.columns == [*docs.columns, "pieces"]
    assert 0 < done.count() and done.filter("pieces.decoded != text").count() == 0


def test_every_stage_takes_an_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
