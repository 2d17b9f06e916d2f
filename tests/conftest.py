import os
import tempfile

import duckdb
import pytest

from qualiscope.session import build_session

FEED_TABLES = [
    "contribution", "targets", "metric_facts", "metric_dim", "index_status", "scorecard",
    "cell_counters", "cell_dual_counters", "district_map", "cluster_map",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]",
        "qualiscope-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with every feed table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in FEED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_views(sf001)
    yield con
    con.close()
