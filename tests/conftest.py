"""Shared fixtures: a local session, the test-data folders and a DuckDB comparer.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
(and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from geomood.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("geomood-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)


def _norm(v, digits: int = 9):
    import datetime as dt

    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row)
                   for row in pdf.itertuples(index=False, name=None))


def duck_frame(data_dir: str, sql: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).arrow().read_all().to_pandas(date_as_object=True)


def assert_same_rows(spark_df, duck_pdf, digits: int = 9) -> None:
    got = rows_of(spark_df.toPandas(), digits)
    want = rows_of(duck_pdf, digits)
    assert sum(got.values()) == sum(want.values()), (sum(got.values()), sum(want.values()))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
