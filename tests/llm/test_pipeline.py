import pytest
from pyspark.sql.functions import lit, raise_error

from corpus_pipeline import STAGES, run
from funnelmill.files import Folder
from funnelmill.session import get_shared_dir, written
from tests.comparison import rows_of
from tests.llm.corpora import documents, prose, with_conflicting_columns

TEST_ITEM, PASSAGE = prose(1, 30), prose(2, 60)


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, TEST_ITEM)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    rows = [
        *[(1, f"{prose(3, 60)}\n{PASSAGE}")] * 2,
        (2, f"{PASSAGE}\n{prose(4, 60)}"),
        (3, prose(5, 220_000)),
        (4, None),
        (5, "buy now " * 40),
        (6, PASSAGE),
        (7, f"{prose(5, 220_000)} and more"),
        (8, f"{prose(6, 60)} {TEST_ITEM}"),
        (None, prose(7, 60)),
    ]
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    expected_dtypes, dropped_ids = df.dtypes, []
    for _, stage in STAGES[:-1]:
        prev_df, df = df, written(stage(spark, df, folder))
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in rows_of(
                    prev_df.select("doc_id").exceptAll(df.select("doc_id"))
                )
            ]
        )
        assert df.dtypes == expected_dtypes
    assert dropped_ids == [[4, 5], [6], [1, 7], [8]]
    assert rows_of(df.where("doc_id = 2"), "text", "n_chars") == [
        (prose(4, 60), len(prose(4, 60)))
    ]
    assert set(rows_of(STAGES[-1][1](spark, df, folder), "doc_id")) == {
        (1,),
        (2,),
        (3,),
        (None,),
    }


def test_pipeline_completes_when_first_stage_drops_all_rows(spark, folder):
    documents(spark, [(1, "too short")]).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage_and_cleans_up_temp_tables(
    spark, folder, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return written(docs).withColumn("text", raise_error("stopped").cast("string"))

    rows = [(1, PASSAGE), (2, f"{PASSAGE} too"), (3, "too short"), (4, prose(3, 60))]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    shared_dir = Folder(spark, get_shared_dir(spark))
    failing_stages = [(name, failing_stage) for name, _ in STAGES]
    tables_before = shared_dir.names("{rows,transient}-*")

    monkeypatch.setattr("corpus_pipeline.STAGES", STAGES[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        run(spark, folder, f"{folder}/stages")
    monkeypatch.setattr("corpus_pipeline.STAGES", failing_stages[:2] + STAGES[2:])
    assert set(rows_of(run(spark, folder, f"{folder}/stages"), "doc_id")) == {
        (1,),
        (4,),
    }
    assert shared_dir.names("{rows,transient}-*") == tables_before
