import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.session import build_session
from holdfast.sources.tables import SCHEMAS
from holdfast.sources.workspace import Workspace
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table, read_stored_rows


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC session time zone to catch results that depend on it.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory with the small dataset plus edge-case rows, split into three Parquet files per table."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        table = make_arrow_table(
            name, [*read_stored_rows(small_dir, name), *EDGE_CASE_ROWS.get(name, [])]
        )
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(pa.array(range(part, len(table), 3)))
            pq.write_table(rows, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
