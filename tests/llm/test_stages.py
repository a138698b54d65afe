import pytest
from pyspark.errors import PySparkException

from sessionflow.llm.stages import StagedRun
from tests.llm.support import sort_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.range(10).toDF("doc_id").write.parquet(f"{tmp_path}/data/documents.parquet")
    return f"{tmp_path}/data"


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


FAILING_STAGE = make_filter_stage("assert_true(doc_id < 8) IS NULL")


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    def make_run(even_stage, large_stage):
        return StagedRun(
            spark,
            [("even", even_stage), ("large", large_stage)],
            data_dir,
            f"{tmp_path}/out",
        )

    failed_run = make_run(make_filter_stage("doc_id % 2 = 0"), FAILING_STAGE)
    with pytest.raises(PySparkException):
        failed_run.finish()
    assert sort_rows(failed_run.report()) == [("even", 10, 5)]
    assert [path.name for path in (tmp_path / "out").iterdir() if path.is_dir()] == [
        "1_even"
    ]

    resumed_run = make_run(FAILING_STAGE, make_filter_stage("doc_id > 5"))
    assert (
        sort_rows(resumed_run.finish())
        == sort_rows(make_run(FAILING_STAGE, FAILING_STAGE).finish())
        == [(6,), (8,)]
    )
    assert resumed_run.report().collect() == [("even", 10, 5), ("large", 5, 2)]


def test_empty_stage_output_propagates_to_next_stage(spark, data_dir, tmp_path):
    stages = [
        ("none", make_filter_stage("doc_id < 0")),
        ("all", make_filter_stage("true")),
    ]
    result = StagedRun(spark, stages, data_dir, f"{tmp_path}/out").finish()
    assert (result.columns, result.count()) == (["doc_id"], 0)


def test_rejects_incomplete_output_and_output_from_another_run(
    spark, data_dir, tmp_path
):
    stages = [("all", make_filter_stage("true"))]
    output_dir = tmp_path / "out"
    (output_dir / "1_all").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="incomplete"):
        StagedRun(spark, stages, data_dir, str(output_dir)).finish()
    with pytest.raises(ValueError, match="another run"):
        StagedRun(spark, stages, f"{tmp_path}/other", str(output_dir)).finish()
