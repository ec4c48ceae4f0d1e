"""Tests for ingesting sales CSV files."""

import gzip

import pytest

from demandcast.plans.baselines import forecast_promo_mean_log
from demandcast.plans.baselines_sql import FORECAST_PROMO_MEAN_LOG
from demandcast.plans.ingest import load_sales_files, prepare_horizon, prepare_sales
from demandcast.sources.feed import HEADER
from demandcast.sources.tables import TableCatalog
from tests.support import assert_matches_sql, august, collect_sorted_rows

LINE = "9007199254740993,2017-08-15,1,10,-0.1,"
ROW = (9007199254740993, august(15), 1, 10, -0.1, False, 1687)


@pytest.fixture
def load(spark, tmp_path_factory, tmp_path):
    def load_lines(*lines, **options):
        input_dir = tmp_path_factory.mktemp("received")
        (input_dir / "sales.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        return collect_sorted_rows(
            load_sales_files(spark, str(input_dir), str(tmp_path), **options)
        )

    return load_lines


def test_load_deduplicates_rows_and_overwrites_on_rerun(load):
    assert load(HEADER, "1,2017-01-01,2,20,NaN,True")[0][4:6] == (None, True)
    assert load(HEADER, LINE, LINE) == [ROW]


def test_loads_headerless_files_with_day_indexes(load):
    assert load(LINE.replace("2017-08-15", "1687"), header=False, day_numbers=True) == [
        ROW
    ]


# Synthetic input that is intentionally malformed.
@pytest.mark.parametrize(
    "lines",
    [
        [HEADER, LINE, "2,2017-02-30,1,10,1,True"],
        [HEADER, LINE, "2,2017-08-01,1,10,many,True"],
        [HEADER, LINE, "2,2017-08-01,1,10"],
        [HEADER, LINE, "2,2017-08-01,1,10,1,True,7"],
        [HEADER, LINE, "2,2017-08-01,,10,1,True"],
        ["id,date,item_nbr,store_nbr,unit_sales,onpromotion", LINE],
    ],
)
def test_malformed_file_raises_and_preserves_existing_table(
    spark, tmp_path, load, lines
):
    load(HEADER, LINE)
    with pytest.raises(Exception, match="FAILED_READ_FILE|lacks its id"):
        load(*lines)
    assert collect_sorted_rows(TableCatalog(spark, str(tmp_path)).sales()) == [ROW[:-1]]


def test_downstream_jobs_read_processed_tables(spark, sample, tmp_path):
    prepare_sales(spark, sample, str(tmp_path))
    prepare_horizon(spark, sample, str(tmp_path))
    assert_matches_sql(
        forecast_promo_mean_log(spark, str(tmp_path)), FORECAST_PROMO_MEAN_LOG, sample
    )
