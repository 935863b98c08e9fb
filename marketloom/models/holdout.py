"""Time-based holdout: test on the most recent rows, since models will be applied to future data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

TEST_DAYS = 180


def is_recent(date_col: Column, history_df: DataFrame, days: int = TEST_DAYS) -> Column:
    """Return whether ``date_col`` is fewer than ``days`` before its maximum in ``history_df``."""
    (latest_date,) = history_df.agg(F.max(date_col)).first()
    return datediff(lit(latest_date), date_col) < days
