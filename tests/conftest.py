from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from supplyline import schema
from supplyline.session import build_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="supplyline-warehouse-")
    session = build_session("supplyline-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [t.name for t in schema.MODEL_TABLES] + ["order_feed", "feed_archive"]:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def sort_key(row) -> tuple:
    return tuple((value is None, str(value)) for value in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=sort_key)
