"""End-to-end tests for the audit pipeline and the metrics read from its outputs."""

import json
import shutil
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    crashing,
    data_files,
    create_df,
    collect_sql_rows,
    trip,
    collect_tuples,
    write_tables,
)
from tollgauge.plans import audit, stages
from tollgauge.plans.demand import rain_elasticity
from tollgauge.sources.results import ResultStore

RESULT_NAMES = {
    "ghost_trip_audit",
    "summary",
    "top_leakage",
    "velocity_grid",
    "border_effect",
}
RESULT_NAMES |= {"daily_trips", "monthly_tips", "weather", "elasticity"}


@pytest.fixture(scope="module")
def finished_run(spark, medium_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("audit")
    return run_dir, collect_tuples(
        audit.full_audit_run(spark, medium_dir, str(run_dir))
    )


def write_result(output_dir, name, text):
    Path(output_dir, name).mkdir(parents=True)
    Path(output_dir, name, "part-0").write_text(text)
    Path(output_dir, name, "_SUCCESS").touch()


def test_full_run_writes_all_results_and_separates_observed_from_imputed(
    spark, medium_dir, finished_run
):
    run_dir, metrics = finished_run
    output_names = {path.name for path in run_dir.iterdir()}
    assert output_names == RESULT_NAMES | {
        "source_gaps",
        "export_outcomes",
        "unified",
        "imputed",
    }
    assert {path.name for path in (run_dir / "velocity_grid").glob("src_*")} == {
        "src_year=2024",
        "src_year=2025",
    }

    metric_names = (
        "trips_2025",
        "ghost_count",
        "revenue_2025",
        "q1_2024_vol",
        "q1_2025_vol",
    )
    columns = ", ".join(["(SELECT count(*) FROM {all_trips_view})", *metric_names[1:]])
    (observed,) = collect_sql_rows(
        medium_dir, f"SELECT {columns} FROM {{impact_summary}}"
    )
    assert {metric: value for metric, value, *_ in metrics} == dict(
        zip(metric_names, observed)
    )

    imputed, total = ({row[0]: row[column] for row in metrics} for column in (2, 3))
    imputed_dfs = [
        spark.read.parquet(str(fleet_dir))
        for fleet_dir in (run_dir / "imputed").iterdir()
    ]
    assert imputed["trips_2025"] == sum(df.count() for df in imputed_dfs) > 0
    assert (
        total["ghost_count"]
        == spark.read.csv(str(run_dir / "ghost_trip_audit"), header=True).count()
    )


def test_run_stops_at_failed_stage_and_restart_matches_clean_run(
    spark, medium_dir, output_dir, finished_run, caplog
):
    with crashing(stages, "impute_missing_month", after=True):
        audit.full_audit_run(spark, medium_dir, output_dir)
    assert not RESULT_NAMES & {path.name for path in Path(output_dir).iterdir()}
    imputed_files = data_files(output_dir)

    for _ in range(2):
        assert_rows(
            audit.full_audit_run(spark, medium_dir, output_dir), finished_run[1]
        )
    assert data_files(output_dir) == imputed_files
    assert (
        "source files are missing" in caplog.text
        and "source files are undersized" in caplog.text
    )


def test_failed_ghost_stage_leaves_no_results_marked_complete(
    spark, medium_dir, finished_run, output_dir
):
    shutil.copytree(finished_run[0], output_dir)
    with crashing(stages, "write_ghost_log"):
        audit.full_audit_run(spark, medium_dir, output_dir)
    assert not any(map(ResultStore(spark, output_dir).has, RESULT_NAMES))
    assert_rows(audit.full_audit_run(spark, medium_dir, output_dir), finished_run[1])


def test_writes_time_series_when_weather_data_is_missing(
    spark, tmp_path, output_dir, caplog
):
    data_dir = write_tables(tmp_path, [trip()])
    for path in tmp_path.glob("weather_*"):
        path.unlink()
    assert rain_elasticity(spark, data_dir, output_dir).count() == 0
    store = ResultStore(spark, output_dir)
    assert [
        store.scan_table(name).count() for name in ("daily_trips", "monthly_tips")
    ] == [1, 1]
    assert "There is no weather" in caplog.text


def test_missing_incomplete_or_corrupt_result_nulls_only_its_own_metrics(
    spark, finished_run, output_dir, caplog
):
    run_dir, _ = finished_run
    baseline = audit.read_dashboard(ResultStore(spark, str(run_dir))).first().asDict()
    assert None not in baseline.values()

    shutil.copytree(
        run_dir,
        output_dir,
        ignore=shutil.ignore_patterns("weather", "monthly_tips", "top_leakage"),
    )
    Path(output_dir, "border_effect/_SUCCESS").unlink()
    # These two synthetic results are intentionally malformed.
    write_result(
        output_dir,
        "monthly_tips",
        "month,avg_surcharge,avg_tip_pct\n1,2.5,30\n2,lots,31\n",
    )
    write_result(output_dir, "top_leakage", "<html>not found</html>\n")

    null_metrics = ["rain_correlation", "rain_verdict", "top_border_loc"]
    null_metrics += ["tip_correlation", "crowding_out", "worst_leakage_loc"]
    assert audit.read_dashboard(
        ResultStore(spark, output_dir)
    ).first().asDict() == baseline | dict.fromkeys(null_metrics)
    assert (
        sum(record.getMessage().startswith("Leaving") for record in caplog.records) == 4
    )


def test_report_defaults_missing_summary_fields_to_zero_and_allows_missing_elasticity(
    spark, output_dir
):
    write_result(output_dir, "summary", json.dumps({"ghost_count": 7}))
    assert_rows(
        audit.read_report(ResultStore(spark, output_dir)),
        [
            ("summary", 1, "revenue_2025", 0.0),
            ("summary", 2, "ghost_count", 7.0),
            ("summary", 3, "q1_pct_change", 0.0),
        ],
    )


def test_elasticity_text_preserves_precision_and_skips_blank_lines(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path / "written"))
    store.sink_elasticity_text(
        create_df(spark, "correlation double, slope double", [(None, 1e-7 / 3)])
    )
    assert collect_tuples(store.scan_elasticity_text()) == [
        ("Correlation", None),
        ("Slope", 1e-7 / 3),
    ]

    write_result(tmp_path, "elasticity", "\nCorrelation: -0.25\n  \nSlope: 3\n")
    assert collect_tuples(ResultStore(spark, str(tmp_path)).scan_elasticity_text()) == [
        ("Correlation", -0.25),
        ("Slope", 3.0),
    ]


def test_rerun_with_too_few_days_clears_stale_elasticity(
    spark, tmp_path, awkward_dir, output_dir
):
    store = ResultStore(spark, output_dir)
    fit = rain_elasticity(spark, awkward_dir, output_dir).first()
    assert collect_tuples(store.scan_elasticity_text()) == [
        ("Correlation", fit.correlation),
        ("Slope", fit.slope),
    ]

    assert (
        rain_elasticity(spark, write_tables(tmp_path, [trip()]), output_dir).count()
        == 0
    )
    assert store.scan_elasticity_text().count() == 0


def test_stored_tables_match_reference_sql(spark, awkward_dir, output_dir):
    audit.dashboard_figures(spark, awkward_dir, output_dir)
    for name in RESULT_NAMES - {"summary", "weather", "elasticity"}:
        assert_rows(
            ResultStore(spark, output_dir).scan_table(name),
            collect_sql_rows(awkward_dir, f"FROM {{{name}}}"),
        )
