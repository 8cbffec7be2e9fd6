import os
import tempfile

import pytest

from starloom.schemas import SOURCE_SCHEMAS
from starloom.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starloom-test-")
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_DIR}/odd"


def write_source_dir(spark, rows_by_table: dict[str, list[tuple]]) -> str:
    """A folder of source tables made from the given rows (other tables empty)."""
    path = tempfile.mkdtemp(prefix="starloom-src-")
    for name, schema in SOURCE_SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path
