"""Replay a captured table as a stream of files.

The rows are cut into consecutive slices of a clock column and each slice is
committed as its own folder, in order, so a file stream source sees them
arrive one after another, as they did live.  Inside a slice the rows of one
key (a capture, a topic partition) share one file, so a key's rows arrive in
clock order however the source groups files into micro-batches.  The number of
files follows the number of rows, so that writing and reading a slice spread
over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 1 << 18


class TableReplay:
    def __init__(
        self,
        df: DataFrame,
        folder: str,
        clock: str,
        keys: Sequence[str],
        slices: int = 4,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.df = df
        self.folder = folder.rstrip("/")
        self.clock = clock
        self.keys = list(keys)
        self.slices = slices
        self.written = 0
        span = df.agg(F.min(clock).alias("lo"), F.max(clock).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
        self.lo, self.hi = span["lo"], span["hi"]
        self.files_per_slice = max(2, -(-span["rows"] // (slices * rows_per_file)))

    @property
    def pattern(self) -> str:
        """Glob of every slice file, for a file stream source."""
        return f"{self.folder}/slice-*/*.parquet"

    def _slice(self, i: int) -> DataFrame:
        if self.lo is None:
            return self.df.where(F.lit(False))
        width = (self.hi - self.lo) // self.slices + 1
        start = self.lo + i * width
        # As a plain range, which the scan can use to skip what lies outside.
        return self.df.where(F.col(self.clock).between(min(start, self.hi + 1), min(start + width - 1, self.hi)))

    def write_next(self) -> bool:
        """Commit the next slice; False once every slice is written."""
        if self.written >= self.slices:
            return False
        part = self._slice(self.written)
        part.repartition(self.files_per_slice, *self.keys).write.parquet(f"{self.folder}/slice-{self.written:05d}")
        self.written += 1
        return True

    def write_all(self) -> None:
        while self.write_next():
            pass
