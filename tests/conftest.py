import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from aquasentry.session import shared_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("aquasentry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    try:
        shared_dir(session)
    except RuntimeError:
        # Only when the session names no shared folder: a scratch folder for this test run.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def duck(sf001):
    """DuckDB with the sf0.01 tables registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    for name in ["plant_readings", "plant_messages", "latency_log_lines", "query_progress", "csv_lines",
                 "process16_readings", "swat_readings", "wadi_readings"]:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    yield con
    con.close()
