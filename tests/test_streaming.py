"""Streaming tests covering restarts, failures and late-arriving data."""

import shutil
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.etl import specs
from tallyhouse.plans import sql
from tallyhouse.reports import risk
from tallyhouse.session import create_local_dataframe
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.layers import LayeredTable
from tests.comparing import assert_rows_equal, rows_of
from tests.files import make_response_line

# The second batch contains a late quote and a duplicate; the malformed JSON line is synthetic test data.
RESPONSES = [
    [
        make_response_line(1, "2020-10-13T00:09:59.999999Z", 99),
        make_response_line(2, "2020-10-13T00:10:00", 98),
        "no json",
    ],
    [
        make_response_line(3, "2020-10-12T17:58:00-06:00", 97),
        make_response_line(4, "2020-10-13T00:09:59.999999Z", 99),
    ],
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "output"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends raw rows, with defaults for omitted columns, and returns the table as a stream."""

    def append_rows(table_name: str, *rows: dict):
        schema = schemas.struct(
            seq=schemas.BIGINT,
            **{c.name: c.dataType for c in schemas.BY_TABLE[table_name]}
        )
        defaults = {
            "user_id": "ana",
            "amount": Decimal(1),
            "currency": "mxn",
            "event_name": "login",
        }
        defaults |= {
            "interface": "app",
            "tx_status": "ok",
            "event_timestamp": datetime(2020, 1, 1),
        }
        landing_table = Table(spark, str(tmp_path / table_name))
        landing_table.append(
            create_local_dataframe(
                spark,
                [[(defaults | row)[name] for name in schema.names] for row in rows],
                schema,
            )
        )
        return spark.readStream.schema(schema).parquet(landing_table.path)

    return append_rows


def test_layered_table_aggregates_batches_with_bounded_write_amplification(
    spark, table
):
    counts_table = LayeredTable(
        spark,
        table.path,
        schemas.struct(id=schemas.BIGINT, n=schemas.BIGINT),
        {"n": "sum(n)"},
    )
    rows_written_by_file = {}
    for batch_id in range(8):
        for _ in range(2):
            counts_table.apply(
                batch_id,
                spark.range(10 * batch_id, 10 * batch_id + 11).selectExpr(
                    "id", "1 AS n"
                ),
            )
        rows_written_by_file |= {
            path: pq.read_metadata(path).num_rows
            for path in Path(table.path).rglob("*.parquet")
        }
        assert counts_table.read().selectExpr("count(*)", "sum(n)").first() == (
            10 * batch_id + 11,
            11 * (batch_id + 1),
        )
    assert sum(rows_written_by_file.values()) <= 88 * 2.5
    with pytest.raises(Exception, match="stopped"):
        counts_table.apply(
            8, spark.range(1).selectExpr("id", "raise_error('stopped') AS n")
        )
    assert counts_table.read().count() == 81


def test_flag_recent_login_flags_each_withdrawal_once_despite_duplicate_spans(frame):
    def make_timestamp(hour: int, minute: int, microsecond: int = 0) -> datetime:
        return datetime(2020, 1, 1, hour, minute, 0, microsecond)

    logins = [
        ("ana", make_timestamp(9, 10)),
        ("ana", make_timestamp(9, 30)),
        ("ana", make_timestamp(10, 45)),
        ("ana", None),
        (None, make_timestamp(9, 10)),
    ]
    spans_df = risk.login_spans(
        frame("user_id string, event_timestamp timestamp", logins)
    )
    expected = [
        *[(1, "ana", make_timestamp(9, 10), True)] * 2,
        (1, "ana", make_timestamp(9, 9), False),
        (2, "ana", make_timestamp(10, 30), True),
        (None, "ana", make_timestamp(10, 30, 1), False),
        (3, None, make_timestamp(9, 10), False),
        (4, "ana", None, False),
    ]
    withdrawals_df = frame(
        "id bigint, user_id string, event_timestamp timestamp",
        [row[:3] for row in expected],
    )
    assert_rows_equal(
        risk.flag_recent_login(withdrawals_df, spans_df.union(spans_df)), expected
    )
