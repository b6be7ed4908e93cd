import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from offercast.session import ROWS_PER_KEY, SMALL_INPUT_BYTES, build_session
from offercast.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small portfolio with hot keys, duplicates, nulls and invalid values."""
    return samples.write_portfolio(
        tmp_path_factory.mktemp("awkward"), samples.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a portfolio with saved models but no rows or input files."""
    return samples.write_portfolio(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that sets Spark options for the duration of the test."""
    changed_keys = set()

    def set_options(options: dict[str, str]) -> None:
        changed_keys.update(options)
        for key, value in options.items():
            spark.conf.set(key, value)

    yield set_options
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the large-input code paths: disable automatic broadcast joins and split hot keys."""
    configure(
        {
            SMALL_INPUT_BYTES.key: "0",
            ROWS_PER_KEY.key: "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
