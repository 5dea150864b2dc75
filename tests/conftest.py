import math
import os
import tempfile

import duckdb
import pytest

from sanitas.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["food_inspections", "inspection_updates", "address_points", "geocoder_responses", "edit_rules"]


def data_dir(name: str) -> str:
    """A data folder under the test data root: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="sanitas-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="sanitas-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-6):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tolerance * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)
