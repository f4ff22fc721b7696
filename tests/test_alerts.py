from hazemill.operators.alerts import threshold_alerts
from hazemill.plans import inputs
from hazemill.plans.alerts import jobs
from hazemill.sources.datasets import scan_source
from tests.awkward import write_source
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import FIRST_HOUR, to_epoch_seconds, make_raw_row


def test_alerts_with_windows_as_rows_match_reference(spark, awkward):
    alerts_df = threshold_alerts(
        inputs.read_hourly(spark, awkward),
        scan_source(spark, "alert_limits", awkward),
        as_columns=0,
    )
    assert_same_rows(alerts_df, run_reference_sql("threshold_alerts", awkward))


def test_alerts_support_over_1000_window_sizes(spark, tmp_path):
    raw_rows = [
        make_raw_row(
            time=str(to_epoch_seconds(FIRST_HOUR) + 3600 * hour), co=float(hour % 13)
        )
        for hour in range(90)
        if hour % 7
    ]
    limits = [(hours, "co", hours, 5.5, "warn") for hours in range(1, 1002)]
    source = write_source(tmp_path, {"raw_readings": raw_rows, "alert_limits": limits})
    assert_same_rows(
        jobs.threshold_alerts(spark, source),
        run_reference_sql("threshold_alerts", source),
    )
