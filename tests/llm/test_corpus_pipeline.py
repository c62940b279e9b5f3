import os

import corpus_pipeline
from quarry.llm.jobs import table


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        assert docs.columns == columns or name == "packing"
        ids = left
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids
