"""Tests for loading the smaller tables and completed forecasts from CSV. All test data is synthetic."""

import pytest

from demandcast.plans.baselines import forecast_mean_log
from demandcast.plans.delivery import blend_forecasts
from demandcast.plans.ingest import load_forecast_files, load_table_files
from demandcast.sources.csv_files import write_csv
from demandcast.sources.schemas import PLAIN_TABLE_KEYS
from demandcast.sources.tables import TableCatalog
from tests.support import collect_sorted_rows

STORES_HEADER = "store_nbr,city,state,type,cluster"


def received(tmp_path, name, *lines):
    path = tmp_path / f"{name}.csv"
    path.write_text("\n".join(lines))
    return str(path)


@pytest.mark.parametrize("table", PLAIN_TABLE_KEYS)
def test_load_resolves_columns_by_name_and_ignores_extras(
    spark, awkward, tmp_path, table
):
    source_df = TableCatalog(spark, awkward)[table]
    write_csv(
        source_df.selectExpr("'a, b' AS remark", *reversed(source_df.columns)),
        str(tmp_path / "files"),
    )
    load_table_files(spark, str(tmp_path / "files"), str(tmp_path), table)
    loaded_df = TableCatalog(spark, str(tmp_path))[table]
    assert loaded_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        source_df.distinct() if PLAIN_TABLE_KEYS[table] else source_df
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (
            [STORES_HEADER, "2,Alden,North,A,1", "2,Alden,North,A,"],
            "missing or ambiguous store_nbr",
        ),
        ([STORES_HEADER, ",Alden,North,A,1"], "missing or ambiguous store_nbr"),
        ([STORES_HEADER, "2,Alden,North,A,many"], "MALFORMED"),
        (["store_nbr,city,state", "2,Alden,North"], "lacks the columns type, cluster"),
    ],
)
def test_invalid_file_raises_and_preserves_existing_table(
    spark, tmp_path, lines, complaint
):
    load_table_files(
        spark,
        received(tmp_path, "good", STORES_HEADER, "1,Brook,,B,3"),
        str(tmp_path),
        "stores",
    )
    with pytest.raises(Exception, match=complaint):
        load_table_files(
            spark, received(tmp_path, "flawed", *lines), str(tmp_path), "stores"
        )
    assert collect_sorted_rows(TableCatalog(spark, str(tmp_path))["stores"]) == [
        (1, "Brook", None, "B", 3)
    ]


def test_forecast_load_overwrites_only_run_with_same_name(spark, tmp_path):
    for index, (run, line) in enumerate(
        [("007", "1,2.5"), ("a/b=c", "1,NaN"), ("007", "2,4")]
    ):
        load_forecast_files(
            spark,
            received(tmp_path, index, "id,unit_sales", line, line),
            str(tmp_path),
            run,
        )
    assert collect_sorted_rows(
        TableCatalog(spark, str(tmp_path))["stored_forecasts"]
    ) == [(1, "a/b=c", None), (2, "007", 4.0)]


def test_blends_exported_forecast_with_external_forecast(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    row_id, units = (
        forecast_mean_log(spark, awkward, output_dir).filter("unit_sales > 0").first()
    )
    load_forecast_files(spark, str(tmp_path / "forecast_mean_log"), output_dir, "ours")
    load_forecast_files(
        spark,
        received(tmp_path, "theirs", "id,unit_sales", f"{row_id},10"),
        output_dir,
        "theirs",
    )
    expected = 0.4 * round(units, 3) + 0.6 * 10
    assert collect_sorted_rows(
        blend_forecasts(spark, output_dir, runs=("ours", "theirs"))
    ) == [(row_id, pytest.approx(expected))]
