"""Ordered files, the staging table, the monthly star load and the running profile."""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from envcast.plans import exports
from envcast.schemas import ENRICHED_COLUMNS
from envcast.sources.tables import read_table


def test_files_in_order_of_their_names_hold_the_rows_in_order(spark, data_dir):
    rows = exports.sort_chronological(spark, str(data_dir / "sf0.001"))
    folder = {str(Path(file.removeprefix("file:")).parent) for file in rows.inputFiles()}.pop()
    files = sorted(Path(folder).glob("*.parquet"))
    assert len(files) > 1
    from_files = [tuple(r.values()) for f in files for r in pq.read_table(f, columns=["location_id", "date", "run_id"]).to_pylist()]
    by_position = rows.orderBy("position").collect()
    assert from_files == [(r["location_id"], r["date"], r["run_id"]) for r in by_position]
    assert [r["position"] for r in by_position] == list(range(1, len(by_position) + 1))


def test_value_that_does_not_fit_fails_the_staging_load(spark, scratch):
    header, row = ",".join(ENRICHED_COLUMNS), ["1", "2", "2025-01-01 00:00:00", *["1.5"] * 28, *["0"] * 8]
    Path(scratch, "good.csv").write_text(f"{header}\n{','.join(row)}\n")
    assert exports.load_staging(spark, scratch, "envcast.staging_test").count() == 1
    Path(scratch, "bad.csv").write_text(f"{header}\n{','.join(['x', *row[1:]])}\n")  # made up: text in a number column
    with pytest.raises(Exception):
        exports.load_staging(spark, scratch, "envcast.staging_test")
