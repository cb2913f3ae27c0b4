import pytest

from corpus_pipeline import STAGES, run
from roadpulse.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCUMENTS = [
    make_document(doc_id, prose(doc_id, 200), "large" if doc_id < 150 else "small")
    for doc_id in range(180)
]
BAD_DOCUMENTS = [
    make_document(200, "buy now " * 50),
    make_document(201, None, "large"),
    make_document(202, prose(3, 200).upper(), "large"),
    make_document(203, apply_random_edits(prose(4, 200), 2, 0), "large"),
]


def test_each_stage_produces_expected_output(spark, tmp_path, codec):
    data_dir = write_corpus(tmp_path, documents=CLEAN_DOCUMENTS + BAD_DOCUMENTS)
    docs = spark.createDataFrame(CLEAN_DOCUMENTS + BAD_DOCUMENTS, DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered_ids, exact_dedup_ids, near_dedup_ids, _ = (
        sorted(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered_ids == [*range(180), 202, 203]
    assert exact_dedup_ids == [doc_id for doc_id in filtered_ids if doc_id != 3]
    assert near_dedup_ids == exact_dedup_ids[:-1]
    mixed_rows = stage_outputs[-1]
    assert sum(row.source == "small" for row in mixed_rows) > 0.4 * len(mixed_rows)

    encoded_rows = run(spark, data_dir).collect()
    assert sorted(
        (row.doc_id, codec.original.decode(row.ids)) for row in encoded_rows
    ) == sorted(row[:2] for row in mixed_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, stage):
    rows = [
        make_document(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5]
    docs = with_conflicting_columns(spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA))
    result = materialize(stage(spark, docs, "unused"))
    assert not result.isEmpty()
    assert result.dtypes == docs.dtypes or stage is STAGES[-1][1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).collect() == []
