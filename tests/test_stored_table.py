"""Tests that versioned table writes are atomic and never delete existing files."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from demandcast.functions.checks import require
from demandcast.periods import DEFAULT_SCHEDULE
from demandcast.sources.feed import merge_feed
from demandcast.sources.sales_table import SalesTable
from demandcast.sources.schemas import FEED_SCHEMA, SALES_SCHEMA
from demandcast.sources.stored_table import VersionedTable
from demandcast.sources.versions import VersionedFolder
from tests.support import august, collect_sorted_rows


def test_reading_missing_table_raises(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 10), step="shifted")
    table.append(spark.range(1), step="extended")
    assert collect_sorted_rows(table.read()) == [(0,), (10,), (11,)]
    assert table.version().notes["step"] == "extended"
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            spark.range(100).filter(require(col("id") < 99, lit("power cut")))
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for n_rows in (1, 2):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(n_rows))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_concurrent_commit_from_stale_version_raises(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    base_version = versioned_folder.current()
    versioned_folder.commit(base_version, ["faster"], {})
    with pytest.raises(RuntimeError, match="another job"):
        versioned_folder.commit(base_version, ["slower"], {})
    assert versioned_folder.current().folders == ["faster"]


class TestMergingTheFeed:
    @pytest.fixture(autouse=True)
    def stored_sales(self, spark, tmp_path):
        self.spark = spark
        self.versions = VersionedFolder(spark, str(tmp_path / "sales"))
        self.sales = SalesTable(spark, self.versions.path)
        self.quarantine = VersionedTable(spark, str(tmp_path / "quarantine"))
        existing_rows = [
            (1, date(2017, 7, 31), 1, 10, 1.0, None),
            (2, august(1), 1, 10, 2.0, True),
        ]
        self.sales.replace(spark.createDataFrame(existing_rows, SALES_SCHEMA))

    def merge(self, *lines):
        rows = [
            (line_id, "drop.csv", datetime(2017, 8, day), text)
            for line_id, day, text in lines
        ]
        merge_feed(
            self.spark.createDataFrame(rows, FEED_SCHEMA),
            DEFAULT_SCHEDULE.history,
            self.sales,
            self.quarantine,
        )
        return collect_sorted_rows(
            self.sales.read().select("id", "unit_sales", "onpromotion")
        )

    def test_rewrites_only_affected_month_partitions(self):
        july_partition, old_august_partition = self.versions.current().folders
        assert self.merge((1, 16, "3,2017-08-01,1,10,,")) == [
            (1, 1.0, False),
            (3, None, False),
        ]
        assert july_partition in self.versions.current().folders
        assert old_august_partition not in self.versions.current().folders

    def test_older_record_does_not_overwrite_newer_record(self):
        expected = self.merge((1, 17, "3,2017-08-01,1,10,5,True"))
        assert self.merge((2, 16, "4,2017-08-01,1,10,6,True")) == expected

    def test_merge_is_idempotent(self):
        # The second line is synthetic and intentionally malformed.
        lines = (1, 16, "3,2017-06-01,1,10,5,True"), (2, 16, "3;2017")
        assert (
            self.merge(*lines)
            == self.merge(*lines)
            == [(1, 1.0, False), (2, 2.0, True), (3, 5.0, True)]
        )
        assert collect_sorted_rows(self.quarantine.read()) == [
            (2, "drop.csv", "3;2017", "field_count")
        ]


def test_appends_are_compacted_beyond_max_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("demandcast.sources.stored_table.MAX_APPENDS", 3)
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(11):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch=batch_id
        )
        assert len(table.version().folders) <= 3
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(11)]
    assert table.version().notes["batch"] == 10
