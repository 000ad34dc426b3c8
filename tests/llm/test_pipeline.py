"""The whole pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from kiln.llm.common import documents, written
from kiln.llm.copies import without_copies


def test_stages_keep_columns_and_lose_only_copies(spark, small_tables):
    docs = documents(spark, small_tables)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, small_tables), "pipeline-test")
        assert docs.columns == documents(spark, small_tables).columns
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert packed.select("doc_id").distinct().count() == before


def test_texts_under_null_and_repeated_ids_stay(spark, small_tables):
    def text(start):
        return " ".join(f"w{i}" for i in range(start, start + 100))

    rows = [(i, text(1000 * k)) for k, i in enumerate([None, None, None, 5, 5, 6])]
    docs = spark.createDataFrame(rows + rows[:5] + [(7, text(5000))], "doc_id bigint, text string")
    once = written(without_copies(docs), "pipeline-test")
    assert sorted(map(str, once.collect())) == sorted(map(str, docs.limit(6).collect()))
    near = [(None, text(0) + " end"), (5, text(3000) + " end"), (None, text(9000)), (None, text(9000) + " end")]
    more = written(once.unionByName(spark.createDataFrame(near, docs.schema)), "pipeline-test")
    left = [(r.doc_id, r.text.split()[0]) for r in corpus_pipeline.one_of_similar(spark, more, small_tables).collect()]
    assert sorted(left, key=str) == sorted([(i, f"w{1000 * k}") for k, i in enumerate([None, None, None, 5, 5, 6])] + [(None, "w9000")], key=str)
