import math
import tempfile
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from hazemill.plans.ingestion import jobs
from hazemill.schemas import RAW_READING
from hazemill.session import CHECKPOINT_SETTING, get_shared_folder
from hazemill.sources.datasets import scan_source
from hazemill.sources.markers import APPENDED, COMMITTED, LANDED, Ledger
from hazemill.sources.site_list import read_locations, write_locations
from hazemill.sources.tables import REJECTED_SITES
from hazemill.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import collect_sorted_rows, make_site_df


def test_csv_round_trip_preserves_site_names_and_coordinates(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        '"a"',
        "a\\",
        "\\N",
        "null",
        "#a",
        "Location",
        "Åsen 市",
    ]
    names += ["a\nb", "a\rb", "a\r\nb", "\n", "\t", "\ufeffa"]
    coordinates = [None, 0.1 + 0.2, -1e-9, 90.0, math.nan, math.inf, -math.inf]
    sites_df = make_site_df(
        spark,
        [
            (name, coordinate, coordinate)
            for name in names
            for coordinate in coordinates
        ],
    )
    write_locations(sites_df, str(tmp_path / "sites"))
    assert_same_rows(read_locations(spark, str(tmp_path / "sites")), sites_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_csv_coordinate_is_read_as_null(spark, tmp_path, line_end):
    lines = [
        "Location,Latitude,Longitude",
        "Harbour,51.5,-0.1",
        '"Mill, Upper",north,0.2',
        "",
    ]
    (tmp_path / "sites.csv").write_bytes(line_end.join(lines).encode())
    assert collect_sorted_rows(read_locations(spark, str(tmp_path))) == [
        ("Harbour", 51.5, -0.1),
        ("Mill, Upper", None, 0.2),
    ]


def test_swapped_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "sites.csv").write_text(
        "Location,Longitude,Latitude\nHarbour,-0.1,51.5\n"
    )
    with pytest.raises(Exception, match="sites.csv"):
        read_locations(spark, str(tmp_path)).collect()


def test_invalid_site_rows_are_quarantined(spark, awkward, warehouse):
    jobs.site_list_import(spark, awkward, warehouse)
    assert collect_sorted_rows(
        warehouse.table(REJECTED_SITES).read(), "location", "reason"
    ) == [
        *[(None, "no_name")] * 2,
        ("Harbour", "no_position"),
        *[("Nowhere", "no_position")] * 2,
    ]


def test_missing_source_reads_as_empty_only_with_missing_ok(spark, tmp_path):
    for namespace in (str(tmp_path), "catalog:default"):
        assert scan_source(
            spark, "ingest_cursors", namespace, missing_ok=True
        ).isEmpty()
        with pytest.raises(AnalysisException):
            scan_source(spark, "ingest_cursors", namespace)
    with pytest.raises(ValueError, match="unknown source"):
        scan_source(spark, "readings", str(tmp_path))


def test_intermediate_results_use_configured_checkpoint_dir(spark, warehouse):
    assert get_shared_folder(spark) == spark.conf.get(CHECKPOINT_SETTING)
    assert get_shared_folder(spark) in warehouse.root


def test_existing_namespace_rejects_different_root(spark, warehouse, tmp_path):
    assert (
        Warehouse(spark, warehouse.namespace, f"{warehouse.root}/").root
        == warehouse.root
    )
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, warehouse.namespace, str(tmp_path))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert [folder] == checkpoint_dirs == list(map(str, tmp_path.iterdir()))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_ledger_lookups_stay_bounded_after_a_year_of_hourly_runs(
    spark, tmp_path, monkeypatch
):
    for batch in range(1, 8761):
        for step in (LANDED, APPENDED, COMMITTED, f"all-{LANDED}-{COMMITTED}"):
            (tmp_path / f"{batch}.{step}").touch()
    (tmp_path / f"8761.{LANDED}").touch()
    original_has, lookups = Ledger.has, []
    monkeypatch.setattr(
        Ledger,
        "has",
        lambda ledger, *marker: lookups.append(marker) or original_has(ledger, *marker),
    )
    ledger = Ledger(spark, str(tmp_path))
    assert (ledger.next_batch(), ledger.waiting(LANDED, COMMITTED)) == (8762, [8761])
    assert len(lookups) < 120


def test_batch_appended_out_of_order_is_pending_merge(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    for marker in [(1, LANDED), (2, APPENDED), (2, "merged")]:
        ledger.record(*marker)
    assert ledger.waiting(APPENDED, "merged") == []
    for batch in (1, 0):
        ledger.record(batch, APPENDED)
    assert ledger.waiting(APPENDED, "merged") == [0, 1]
