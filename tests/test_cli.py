import pytest
from pyspark.ml import PipelineModel

from orderlake.cli import JOB_ARGUMENTS, build_parser, main
from orderlake.ml.scoring import BATCH_PREDICTIONS
from orderlake.operators.summaries import SALES_SUMMARY
from orderlake.queries.gold import read_summary
from orderlake.schema import PII_COLUMNS
from orderlake.streaming.scoring import LiveModel
from tests.builders import BASE_DATE, build_export_records, write_csv
from tests.comparison import assert_rows_equal

UNDISCOUNTED = {"order_item_discount": "0", "order_item_discount_rate": "0"}


@pytest.fixture
def exports(tmp_path) -> str:
    lines = [{"order_item_id": str(item_id), **UNDISCOUNTED} for item_id in range(12)]
    write_csv(
        tmp_path / "exports/orders.csv",
        build_export_records(*lines, {"sales": "12,50"}),
    )
    return str(tmp_path / "exports")


@pytest.fixture
def run(spark, lake, capsys):
    def run_job(*args: str) -> str:
        main([*args, "--lake", lake.root.uri], spark)
        return capsys.readouterr().out

    return run_job


def test_per_layer_jobs_run_end_to_end_from_csv_to_streaming_predictions(
    run, lake, exports
):
    assert "12,50" in run("check", exports)
    for job in (["publish", exports], ["bronze"], ["silver"], ["gold"], ["monitor"]):
        run(*job)
    assert "240.0" in run("show", "sales_summary")
    assert "usable_rows=12" in run("train", "--trees", "3")
    run("predict")
    assert_rows_equal(
        lake.gold(BATCH_PREDICTIONS).read().select("prediction"), [(20.0,)] * 12
    )
    run("score")
    assert LiveModel(lake).predictions.read().count() == 12
    assert "|13 " in run("report", "validation_funnel")


def test_reruns_and_maintenance_jobs_preserve_totals(run, lake, exports):
    for job in (
        ["run", "--exports", exports],
        ["republish"],
        ["run", "--exports", exports],
        ["merge"],
        ["compact"],
    ):
        run(*job)
    assert_rows_equal(read_summary(lake, SALES_SUMMARY), [(BASE_DATE, 240.0, 10.0)])
    run("rebuild")
    assert "240.0" in run("reconcile") and "240.0" in run("recent", "--days", "1")
    assert lake.read_bronze().count() == 25
    assert "sales_summary/_version-0000000001" in run("superseded")
    run("lines")
    assert_rows_equal(lake.order_lines.read().select("outcome"), [("inserted",)] * 12)


def test_restated_summary_includes_loaded_exports(run, lake, exports):
    for job in (["load", exports], ["load", exports], ["publish", exports], ["bronze"]):
        run(*job)
    assert "|2024-01-07|12|240.0|480.0|10.0|" in run("restate").replace(" ", "")
    assert "480.0" in run("show", "sales_summary")


def test_without_personal_flag_excludes_pii_from_silver(spark, run, lake, exports):
    run("run", "--exports", exports, "--without-personal", "--horizon", "24 hours")
    run("load", exports, "--without-personal")
    silver_df = spark.read.option("mergeSchema", True).parquet(lake.silver.root.uri)
    assert silver_df.count() == 24 and set(silver_df.columns).isdisjoint(PII_COLUMNS)
    assert lake.checkpoint("bounded_silver").exists()


def test_rebuild_counts_backfill_once_and_serve_outputs_tables_and_model(
    spark, run, lake, exports
):
    for job in (["load", exports], ["rebuild"], ["rebuild"]):
        run(*job)
    assert "input_rows=12" in run(
        "train", "--trees", "3", "--orders", f"{lake.root.uri}/gold/orders"
    )
    *table_paths, model_path = run("serve").split()
    assert [spark.read.parquet(path).count() for path in table_paths] == [1, 1, 1, 12]
    assert PipelineModel.load(model_path).stages[-1].getNumTrees == 3


def test_lake_uri_defaults_to_configured_bucket(monkeypatch):
    monkeypatch.setenv("ORDERLAKE_BUCKET", "shop")
    assert build_parser().parse_args(["gold"]).lake == "s3a://shop"


@pytest.mark.parametrize("job", JOB_ARGUMENTS)
def test_each_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "--lake" in capsys.readouterr().out
