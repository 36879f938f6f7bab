import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("arrival_polls", "later_polls", "arrival_responses", "route_pages")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("busdrift-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="busdrift-test-"))
    yield session
    session.stop()


def data_dir(name: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def rows_of(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_as_sql(df, sql: str, tables_dir: str):
    """The Spark result equals the SQL result as a multiset of rows."""
    got = rows_of(df)
    want = Counter(tuple(_norm(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}")
    return got
