import corpus_pipeline
from isobar.llm.documents import written
from isobar.sources.tables import read_table

from .rows import documents, odd_texts


def test_stages_run_in_order_on_whole_tables(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = written(stage(spark, docs, sf001), "test-stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "secret scan":
            assert docs.count() == before.count()
    assert docs.count() > 0 and docs.where("not round_trip").count() == 0


def test_odd_rows(spark, sf001):
    docs = documents(spark, odd_texts())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() >= 0
        assert stage(spark, documents(spark, []), sf001).count() == 0
