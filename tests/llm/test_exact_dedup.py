import hashlib
import shutil

import pytest

from roadpulse.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    flag_exact_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_duplicate_flags_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    texts = [*EDGE_CASE_TEXTS, "Éa", "éa", "éA", *["hot"] * 60]
    digests = [
        hashlib.sha256((text or "").encode().lower()).hexdigest() for text in texts
    ]
    keep_ids = {digest: doc_id for doc_id, digest in enumerate(digests)}
    expected = [
        (n, keep_ids[digest], digests.count(digest), n == keep_ids[digest], digest)
        for n, digest in enumerate(digests)
    ]
    assert_same_rows(
        flag_exact_duplicates(documents(spark, texts), DigestIndex(spark)), expected
    )


def test_reopened_index_retains_digests_and_batch_replay_is_idempotent(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path / "an index"), buckets=3) as initial_index:
        flag_exact_duplicates(documents(spark, ["old", "other"]), initial_index)
    assert not spark.catalog.tableExists(initial_index.table)

    index = DigestIndex(spark, str(tmp_path / "an index"))
    batch = spark.createDataFrame(
        [make_document(10, "OLD"), make_document(11, "new"), make_document(12, "new")],
        DOCUMENT_SCHEMA,
    )
    for _ in range(2):
        flagged_df = flag_exact_duplicates(batch, index).select(
            "doc_id", "keep_id", "kept"
        )
        assert_same_rows(flagged_df, [(10, 0, False), (11, 12, False), (12, 12, True)])
    assert (index.buckets, index.entries().count()) == (3, 3)


def test_retry_after_interrupted_append_flags_each_document_once(spark, tmp_path):
    docs = documents(spark, ["a", "b", "A"])
    flag_exact_duplicates(
        docs, DigestIndex(spark, str(tmp_path / "finished"), buckets=2)
    )
    # Simulate an interrupted write: a task committed its files, but the job never committed.
    shutil.copytree(
        tmp_path / "finished/buckets-2",
        tmp_path / "killed/buckets-2/_temporary/0/task_1_0001_m_000000",
    )
    flagged_df = flag_exact_duplicates(
        docs, DigestIndex(spark, str(tmp_path / "killed"))
    )
    assert_same_rows(
        flagged_df.select("doc_id", "keep_id", "group_size"),
        [(0, 2, 2), (1, 1, 1), (2, 2, 2)],
    )


def test_index_rewrite_preserves_entries_and_compacts_to_one_file_per_bucket(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for prefix in "ab":
        flag_exact_duplicates(
            documents(spark, [f"{prefix}{i}" for i in range(30)]), index
        )
    assert_same_rows(
        index.rewritten(str(tmp_path / "new"), buckets=3).entries(), index.entries()
    )
    assert len(list(tmp_path.glob("new/buckets-3/*.parquet"))) == 3
    with pytest.raises(ValueError, match="not empty"):
        index.rewritten(str(tmp_path / "old"), buckets=3)


def test_bucketed_join_does_not_shuffle_index(spark):
    index = DigestIndex(spark, buckets=4)
    flag_exact_duplicates(documents(spark, ["a", "b"]), index)
    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    groups = spark.range(9).selectExpr(
        "binary(string(id)) AS digest", "id AS group_size"
    )
    assert get_physical_plan(index.with_keepers(groups)).count("Exchange") == 1


def test_duplicates_are_aggregated_before_index_join(spark, monkeypatch):
    index, plans = DigestIndex(spark), []
    monkeypatch.setattr(
        index,
        "append",
        lambda groups: plans.append(get_physical_plan(index.unseen(groups))),
    )
    flag_exact_duplicates(documents(spark, ["copy"] * 9), index)
    assert "Aggregate" not in plans[0].partition("SortMergeJoin")[0]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    retained_rows = [
        make_document(5, "a"),
        make_document(None, "only null ids"),
        make_document(2, None),
    ]
    duplicate_rows = [
        make_document(5, "a"),
        make_document(4, "A"),
        make_document(None, "a"),
        make_document(None, "only null ids"),
        make_document(1, ""),
    ]
    docs, expected = (
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        for rows in (retained_rows + duplicate_rows, retained_rows)
    )
    deduplicated_df = drop_exact_duplicates(docs, DigestIndex(spark))
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, expected)
