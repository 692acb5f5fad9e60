"""Crash-safe partition rewrites that recover from interruption without losing or duplicating data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import file_size, write_file
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class PartitionRewrite:
    """Stages the full replacement data for a set of partitions in ``folder``, then commits it with ``install``.

    Committing is idempotent, so the next writer calls `finish` first to recover any interrupted rewrite.
    """

    spark: SparkSession
    folder: str
    install: Callable[[DataFrame], None]

    def run(self, content: DataFrame) -> None:
        """Stage and commit ``content``. The DataFrame must have been created after the last call to `finish`."""
        if self.unfinished() is not None:
            raise RuntimeError(f"The rewrite in {self.folder} must be finished first")
        staged_df = self._content.replace(content)
        write_file(self.spark, self._flag, b"installing")
        self._install(staged_df)
        self._content.replace(staged_df.limit(0))

    def finish(self) -> None:
        """Complete an interrupted rewrite, if there is one."""
        if (staged_df := self.unfinished()) is not None:
            self._install(staged_df)

    def unfinished(self) -> DataFrame | None:
        """Return the staged data of a pending rewrite, or None if there is none."""
        return self._content.read() if file_size(self.spark, self._flag) else None

    def _install(self, content: DataFrame) -> None:
        self.install(content)
        write_file(self.spark, self._flag)

    @property
    def _content(self) -> Table:
        return Table(self.spark, f"{self.folder}/content")

    @property
    def _flag(self) -> str:
        return f"{self.folder}/state"
