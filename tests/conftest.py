import os
from pathlib import Path

import pytest

from bestiary.operators import joins
from bestiary.session import create_session
from bestiary.sources.warehouse import Warehouse
from tests.catalogues import make_edge_case_tables
from tests.support import settings, write_input_tables


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            # Allow two attempts per task, which the task failure tests require.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield a new warehouse, then drop all tables and views so later tests can reuse the names."""
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    for (schema,) in spark.sql("SHOW SCHEMAS").collect():
        views = {
            row.viewName for row in spark.sql(f"SHOW VIEWS IN `{schema}`").collect()
        }
        for _, name, _ in spark.sql(f"SHOW TABLES IN `{schema}`").collect():
            spark.sql(
                f"DROP {'VIEW' if name in views else 'TABLE'} IF EXISTS `{schema}`.`{name}`"
            )


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: no broadcasts, hot keys and many partitions."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 3)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield
