"""Test every corpus job on empty and edge-case tables, and against its reference SQL where available."""

import pytest

from roadpulse.llm import queries, sql
from roadpulse.llm.__main__ import JOBS, main
from roadpulse.llm.tables import TABLES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    prose,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan

SQL_STATEMENTS = {
    name: getattr(sql, name.upper()) for name in JOBS if hasattr(sql, name.upper())
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        prose(2),
        prose(2).upper(),
        prose(2) + " more",
        prose(3),
    ]
    rows = [
        make_document(doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=rows)


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory):
    """Write a corpus with nulls in every column, including IDs, and every row duplicated."""
    return write_corpus(
        tmp_path_factory.mktemp("nulls"),
        documents=[
            (None,) * 5,
            make_document(None, prose(1)),
            make_document(7, prose(2), None, None),
        ]
        * 2,
        labels=[(None, None, None), (7, None, None), (7, 1, 1)] * 2,
        pages=[
            (None, None, None),
            (1, None, "<p>x"),
            (None, "http://a.example/", "<p>y"),
        ]
        * 2,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_job_preserves_row_count_with_nulls_and_duplicates(spark, null_dir, name):
    options = {"budget": 1.0} if name == "source_mix" else {}
    assert len(JOBS[name](spark, null_dir, **options).collect()) == 6


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_invalid_utf8(spark, tmp_path, name):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    text_expr = "concat('one ', string(X'FFC3'), ' two')"
    df = spark.sql(
        f"SELECT 1L doc_id, 1L page_id, 'en' lang, 1 toxic, {text_expr} text, {text_expr} html"
    )
    for table in TABLES:
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert len(JOBS[name](spark, str(tmp_path)).selectExpr("hash(*)").collect()) == 1


@pytest.mark.parametrize("job", [queries.source_mix, queries.exact_duplicates])
def test_source_mix_and_exact_deduplication_use_no_python_operators(
    spark, odd_dir, job, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    plans.append(get_physical_plan(job(spark, odd_dir)))
    assert len(plans) > 2
    assert not any(
        node in plan
        for plan in plans
        for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


def test_cli_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(["exact_duplicates", odd_dir, str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(odd_dir, sql.EXACT_DUPLICATES),
    )
