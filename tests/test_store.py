"""The table store: versioned replacement, empty writes, appends and shared folders."""

from fleetlens.session import new_run_dir, shared_dir
from fleetlens.sources.store import TableStore


def test_versions_switch_only_after_a_commit(spark, tmp_path):
    root = str(tmp_path / "store")
    store = TableStore(spark, root)
    first = store.write_version("t", spark.range(3))
    assert first.committed and first.rows == 3
    empty = store.write_version("t", spark.range(0), keep_when_empty=True)
    assert not empty.committed
    assert store.read("t").count() == 3
    store.write_version("t", spark.range(5))
    assert store.read("t").count() == 5
    # a second process (a new store object on the same folder) finds the latest version
    again = TableStore(spark, root)
    assert again.has_version("t") and again.read("t").count() == 5
    assert not again.has_version("missing")


def test_appends_are_batches_that_can_be_read_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    schema = spark.range(0).schema
    assert store.read("a", schema).count() == 0
    added = store.append("a", spark.range(4))
    assert added.rows == 4 and store.read_batch(added, schema).count() == 4
    store.append("a", spark.range(2))
    assert store.read("a", schema).count() == 6


def test_missing_tables_read_as_empty_and_leave_no_trace(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "fresh"))
    assert store.read("none", spark.range(0).schema).count() == 0
    assert not store.has_version("none")
    assert not (tmp_path / "fresh").exists()


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_full_load_partitions_event_tables_by_month(spark, tmp_path, capsys):
    import datetime as dt

    from fleetlens.operators import loads
    from rows import fault, table

    store = TableStore(spark, str(tmp_path / "store"))
    faults = table(spark, "fault_codes", [fault("F1", occurred_at="2024-01-05 00:00:00"),
                                           fault("F2", occurred_at="2024-03-05 00:00:00"),
                                           fault("F3", occurred_at=None)])
    loaded, rows = loads.full_load(store, loads.LOAD_SPECS["fault_codes"], faults, dt.datetime(2024, 4, 1))
    assert rows == 3 and loaded.columns == loads.LOAD_SPECS["fault_codes"].raw_schema.names
    january = loads.read_raw_months(store, loads.LOAD_SPECS["fault_codes"], dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    assert [r["fault_id"] for r in january.collect()] == ["F1"]
    january.explain()
    assert "PartitionFilters: [isnotnull(event_month" in capsys.readouterr().out
