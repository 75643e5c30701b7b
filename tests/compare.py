"""Helpers for building small DataFrames and comparing Spark results with expected rows or DuckDB results."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def table(spark: SparkSession, ddl: str, records) -> DataFrame:
    """Create a multi-partition DataFrame from a DDL schema and tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of tuples are equal within floating-point tolerance, ignoring order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _rows_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got and expected: {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(rows(df), expected.fetchall())


def get_file_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(str(folder)).rglob("*")}


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan before execution, when adaptive query execution (AQE) has not yet re-optimized it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by AQE."""
    df.collect()
    return get_initial_plan(df).split("== Initial Plan ==")[0]


def measure_shuffle_bytes(spark: SparkSession, action) -> int:
    """Run the action and return the total shuffle write bytes across its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def _sort_rows(records) -> list[tuple]:
    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)


def _rows_match(got: tuple, wanted: tuple) -> bool:
    return len(got) == len(wanted) and all(map(_values_match, got, wanted))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
