"""Base class for table sinks, with shared write modes and sequential loading."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
FAILED = -1


class WriteModeError(ValueError):
    """Raised when the write mode is not 'replace', 'append' or 'fail'."""


def to_spark_save_mode(mode: str) -> str:
    """Validate a write mode and return the equivalent Spark save mode."""
    if mode not in SAVE_MODES:
        raise WriteModeError(f"write mode {mode!r} is not one of {list(SAVE_MODES)}")
    return SAVE_MODES[mode]


class Sink(ABC):
    """A destination for named tables, such as a directory or a database."""

    @abstractmethod
    def write(self, name: str, df: DataFrame, mode: str = "replace") -> int:
        """Write one table and return the number of rows written."""

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        mode: str = "replace",
        *,
        keep_going: bool = False,
    ) -> dict[str, int]:
        """Write tables in order and return the number of rows written to each.

        The first failure aborts the load unless ``keep_going`` is set, in which case failures are
        logged and recorded as :data:`FAILED`.
        """
        to_spark_save_mode(mode)
        row_counts = dict.fromkeys(tables, FAILED)
        for name, df in tables.items():
            try:
                row_counts[name] = self.write(name, df, mode)
            except Exception as error:
                if not keep_going:
                    raise
                logger.error("table %s was not written: %s", name, error)
        return row_counts
