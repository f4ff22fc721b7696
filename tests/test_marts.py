import datetime as dt

import pytest
from hazemill.operators.staging import stage_readings
from hazemill.plans import inputs
from hazemill.plans.warehouse import jobs
from hazemill.schemas import RAW_READING, STAGED_READING
from hazemill.sources.tables import COMPACTED_RAW
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_raw_row_at, make_raw_df

CO_BY_SITE = {
    "Plain": {
        "2023-03-09T10": 40,
        "2023-03-09T11": 60,
        "2024-03-09T00": 150,
        "2024-03-09T23": 250,
        "2024-03-10T23": 9,
    },
    "Leap": {"2023-02-28T12": 30, "2024-02-29T12": 20, "2024-03-01T00": 1},
    "Zero": {"2023-03-09T12": 5, "2024-03-09T12": 0, "2024-03-10T12": 1},
    "New": {"2024-03-09T12": 5, "2024-03-10T12": 5},
    "Gap": {"2023-03-09T12": 5, "2024-03-08T12": 5, "2024-03-10T12": 5},
    "Ancient": {"0001-01-01T00": 5},
}


@pytest.fixture
def raw(spark):
    readings = [
        (site, timestamp, co)
        for site, co_by_time in CO_BY_SITE.items()
        for timestamp, co in co_by_time.items()
    ]
    return make_raw_df(
        spark,
        [
            make_raw_row_at(timestamp, location=site, co=co, nh3=None)
            for site, timestamp, co in readings
        ],
    )


def test_compaction_keeps_every_distinct_row(spark, awkward, warehouse):
    jobs.raw_compaction(spark, awkward, warehouse)
    compacted_df = warehouse.table(COMPACTED_RAW).read().select(*RAW_READING)
    assert (
        compacted_df.count()
        == run_sql("SELECT DISTINCT * FROM raw_readings", awkward).num_rows
    )
    assert_same_rows(stage_readings(compacted_df), inputs.read_staged(spark, awkward))
