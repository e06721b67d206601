import os

import pytest
from pyspark.sql import functions as F

from macropanel.session import build_session
from macropanel.sinks.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def shuffles(capsys):
    """Return a function that counts hash-partitioning shuffles in the plan of an unexecuted DataFrame."""

    def count_shuffles(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    return count_shuffles


@pytest.fixture
def counted(spark):
    """Return a function that attaches an accumulator to a DataFrame to count every row read."""

    def attach_counter(df, counter=None):
        counter = counter or spark.sparkContext.accumulator(0)

        def increment():
            counter.add(1)
            return True

        return df.filter(F.udf(increment, "boolean").asNondeterministic()()), counter

    return attach_counter


@pytest.fixture
def configure(spark):
    """Return a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
