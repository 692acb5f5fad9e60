"""Tests for CSV files with multiline fields and varying columns. All files are synthetic."""

import csv
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.batch import load_final_tables
from tallyhouse.etl import specs
from tallyhouse.plans.cleaning import clean_inferred_tables, stage_multiline_csv
from tallyhouse.sources.csv_files import CsvDirectory
from tests.comparing import assert_rows_equal
from tests.files import write_files

FEE = specs.Spec(
    "fee.csv", "FEE", "RAW_FEE", "id", ("dedup",), dialect="office", time_column="at"
)


def test_infers_first_type_compatible_with_all_column_values(tmp_path, warehouse):
    files = {
        "1/fee.csv": [
            "id,at,amount,waived,due,Big.No,empty",
            "007,2020-02-10,1,TRUE,2020-02-10,9223372036854775808,",
            "7,2020-02-11,2,false,2020-02-10,1,NA",
            ",2020-02-10T10:30 +05:30,5e-3,,2020-02-10",
            ",2020-02-12,3",
        ],
        "2/fee.csv": ["at,id", "2020-02-10 00:00:01.1234567Z,8"],
        "3/fee.csv": ["id,only_a_header"],
        "local.csv": ["when,id", "31/12/2020 23:30,x"],
    }
    local_spec = replace(
        FEE, file_name="local.csv", table_name="LOCAL", staging_table_name="RAW_LOCAL"
    )
    local_spec = replace(local_spec, time_column="when", time_format="dd/MM/yyyy HH:mm")
    tables = load_final_tables(
        CsvDirectory(write_files(tmp_path / "in", files)), [FEE, local_spec], warehouse
    )
    expected_types = {
        "SEQ": "bigint",
        "ID": "bigint",
        "AT": "timestamp",
        "AMOUNT": "double",
        "WAIVED": "boolean",
    }
    assert dict(tables["FEE"].dtypes) == expected_types | {
        "DUE": "string",
        "BIG.NO": "double",
        "EMPTY": "string",
    }
    assert_rows_equal(
        tables["FEE"].select("id", "at", "amount", "waived"),
        [
            (7, datetime(2020, 2, 10), 1.0, True),
            (None, datetime(2020, 2, 10, 5), 0.005, None),
            (8, datetime(2020, 2, 10, 0, 0, 1, 123_456), None, None),
        ],
    )
    assert_rows_equal(
        tables["LOCAL"].select("when", "id"), [(datetime(2020, 12, 31, 23, 30), "x")]
    )
