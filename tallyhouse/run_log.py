"""Append-only audit log of pipeline runs, written incrementally as steps execute."""

import io
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import BIGINT, BOOLEAN, TIMESTAMP, INT, STRING, struct
from tallyhouse.sources.storage import move_files, write_file
from tallyhouse.sources.tables import Warehouse

TABLE = "RUN_LOG"
RUN_LEVEL_STEP = "run"
SCHEMA = struct(
    table_name=STRING,
    step=STRING,
    status=STRING,
    step_no=INT,
    row_count=BIGINT,
    message=STRING,
    run_id=STRING,
    logged_at=TIMESTAMP,
    entry_no=INT,
    failed=BOOLEAN,
    rows_in=BIGINT,
)


@dataclass
class StepRecord:
    """Log record for one step on one table. Row counts can be updated until the step ends."""

    table_name: str | None
    step: str
    step_no: int | None = None
    rows_in: int | None = None
    rows_out: int | None = None


class RunLog:
    """Writes a ``start`` row before each step and an ``end`` row after it, so a killed run can still be traced.

    If a step raises, its end row is marked ``failed`` and includes the error. Used as a context manager, the log also
    writes start and end rows for the whole run. Steps may be logged from multiple threads.
    """

    def __init__(self, warehouse: Warehouse):
        self.run_id = uuid.uuid4().hex
        self._table = warehouse.audit(TABLE)
        self._steps_so_far = Counter()
        self._entries_so_far = 0
        self._lock = threading.Lock()

    def __enter__(self) -> "RunLog":
        self._store([StepRecord(None, RUN_LEVEL_STEP)], "start")
        return self

    def __exit__(self, _type, error: BaseException | None, _traceback) -> None:
        self._store([StepRecord(None, RUN_LEVEL_STEP)], "end", error)

    @contextmanager
    def step(
        self, table_name: str, step: str, rows_in: int | None = None
    ) -> Iterator[StepRecord]:
        """Log the enclosed block as the table's next step."""
        with self.steps(table_name, [step], rows_in) as [record]:
            yield record

    @contextmanager
    def steps(
        self, table_name: str, steps: Sequence[str], rows_in: int | None = None
    ) -> Iterator[list[StepRecord]]:
        """Log steps that run as a single Spark job, so they start together and succeed or fail together."""
        with self._lock:
            first_step_no = self._steps_so_far[table_name] + 1
            self._steps_so_far[table_name] += len(steps)
        records = [
            StepRecord(table_name, step, step_no)
            for step_no, step in enumerate(steps, first_step_no)
        ]
        records[0].rows_in = rows_in
        self._store(records, "start")
        try:
            yield records
        except BaseException as error:
            self._store(records, "end", error)
            raise
        self._store(records, "end")

    def read(self) -> DataFrame:
        """Return the log entries for this run.

        ``row_count`` is the input count on start rows and the output count on end rows. If the input was only counted
        during the step, the count is filled in from the end row's ``rows_in``.
        """
        input_count_expr = "max(rows_in) OVER (PARTITION BY table_name, step_no)"
        run_df = self._table.read(SCHEMA).where(F.col("run_id") == self.run_id)
        return run_df.withColumn(
            "row_count", F.expr(f"if(status = 'start', {input_count_expr}, row_count)")
        ).drop("rows_in")

    def _store(
        self,
        records: Sequence[StepRecord],
        status: str,
        error: BaseException | None = None,
    ) -> None:
        with self._lock:
            first_entry_no = self._entries_so_far + 1
            self._entries_so_far += len(records)
        common_fields = {
            "status": status,
            "run_id": self.run_id,
            "logged_at": datetime.now(UTC),
            "failed": error is not None,
        }
        if error is not None:
            common_fields |= {
                "message": f"{type(error).__name__}: {error}",
                "row_count": None,
            }
        rows = [
            vars(record)
            | {
                "entry_no": entry_no,
                "row_count": record.rows_out if status == "end" else record.rows_in,
            }
            for entry_no, record in enumerate(records, first_entry_no)
        ]
        # Write from the driver: a few rows don't justify a Spark job, which could queue behind the work being logged.
        buffer = io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist(
                [row | common_fields for row in rows], to_arrow_schema(SCHEMA)
            ),
            buffer,
        )
        spark = self._table.spark
        table_path = self._table.path
        file_name = f"{self.run_id}-{first_entry_no}.parquet"
        write_file(spark, f"{table_path}/_{file_name}", buffer.getvalue())
        move_files(spark, {f"{table_path}/_{file_name}": f"{table_path}/{file_name}"})
