"""Shared test helpers: DataFrame builders, DuckDB reference queries and result assertions."""

import math
import os
import threading
import uuid
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.schemas import MONEY, RAW_TABLES, TIMESTAMP, to_ddl
from marketloom.session import build_session
from marketloom.sources.scratch import CHECKPOINT_DIR_KEY

SECONDS_BETWEEN_FAILURES = 0.3
SECONDS_BETWEEN_POLLS = 0.005

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    MONEY: pa.decimal128(18, 2),
    TIMESTAMP: pa.timestamp("us"),
}


def start_test_session(folder):
    """Start a small local session in a DST time zone to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.driver.memory": "6g",
        # Generated code runs once on a few rows, so JIT optimisation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[*]", settings)
    if not spark.conf.get(CHECKPOINT_DIR_KEY, None):
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale_factor):
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling omitted columns with null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]

    def build_column(name, dtype):
        values = [record.get(name) for record in records]
        if dtype == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def create_df(spark, rows, schema):
    """Create a DataFrame from rows in any format accepted by :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(rows, schema), to_ddl(schema))


def write_tables(folder, **tables):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder) / f"{name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        # Parquet min/max statistics exclude NaN, so stop DuckDB from using them to prune NaN rows.
        scan_sql = f"read_parquet('{source}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {scan_sql}")
    return connection


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert the rows match in any order: floats within a tolerance, other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(columns, rows, sql, folder):
    """Assert that the columns and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        assert columns == result.columns
        assert_same_rows(rows, result.fetchall())


def get_physical_plan(df):
    """Return the formatted physical plan, which is the final plan if ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    total = sum(stage.shuffleWriteBytes() for stage in _get_stages(spark, action))
    assert total > 0
    return total


def count_input_rows(spark, action):
    """Run ``action`` and return the total input rows read by its jobs."""
    total = sum(stage.inputRecords() for stage in _get_stages(spark, action))
    assert total > 0
    return total


def _get_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long-running sessions evict skipped stages from the status store.
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return [status_store.lastStageAttempt(stage) for stage in stage_ids]


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks.

    Each job gets at most one injected failure, so none exhausts its retries on a slow machine.
    Active jobs are polled frequently, so short queries still see a failure on a fast machine.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_failures():
        while not stop_event.wait(SECONDS_BETWEEN_POLLS):
            active_jobs = set(sc.statusTracker().getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                affected_jobs.update(active_jobs)
                sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
                    executor_id
                )
                for cached_rdd in sc._jsc.getPersistentRDDs().values():
                    cached_rdd.unpersist(True)
                stop_event.wait(SECONDS_BETWEEN_FAILURES)

    executor_id = sc._jsc.sc().env().executorId()
    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert affected_jobs


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    exact_key = [(True, 0) if isinstance(v, float) else (v is not None, v) for v in row]
    return exact_key, [round(v, 6) for v in row if isinstance(v, float)]
