import os

import pytest
from pyspark.sql import SparkSession

from tests.made_up_tables import write_awkward, write_bare, write_empty
from tests.support import count_shuffled_rows
from whytable.sources import workspace

SYNTHETIC_DATASET_WRITERS = {
    "awkward": write_awkward,
    "empty": write_empty,
    "bare": write_bare,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help=f"test every job on these (with commas): folders in TEST_DATA_DIR or {[*SYNTHETIC_DATASET_WRITERS]}",
    )


def pytest_generate_tests(metafunc):
    """Parametrize ``data_dir`` from ``--tables``, or use "awkward" plus any ``also_on`` datasets."""
    if "data_dir" in metafunc.fixturenames:
        tables_option = metafunc.config.getoption("--tables")
        marker = metafunc.definition.get_closest_marker("also_on")
        dataset_names = (
            tables_option.split(",")
            if tables_option
            else ["awkward", *(marker.args if marker else ())]
        )
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The remaining settings only reduce the overhead of running thousands of tiny jobs.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def eager_skew_splitting(configure):
    """Lower AQE thresholds so a few thousand rows with one join key trigger skew handling."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.shuffle.partitions": "64"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"})


@pytest.fixture
def shuffled_rows(spark, configure, monkeypatch):
    """Record the rows shuffled per collected or stored DataFrame, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls = type(spark.range(0))
    counts = []
    original_collect = dataframe_cls.collect
    original_write = workspace._written

    def collect_spy(df):
        rows = original_collect(df)
        counts.append(count_shuffled_rows(df._jdf.queryExecution().executedPlan()))
        return rows

    def write_spy(df, directory):
        df.select("*").collect()
        return original_write(df, directory)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    monkeypatch.setattr(workspace, "_written", write_spy)
    return counts


@pytest.fixture(scope="session")
def made_up_dirs(tmp_path_factory):
    return {
        name: write(tmp_path_factory.mktemp(name))
        for name, write in SYNTHETIC_DATASET_WRITERS.items()
    }


@pytest.fixture
def awkward_dir(made_up_dirs):
    return made_up_dirs["awkward"]


@pytest.fixture
def data_dir(request, made_up_dirs):
    name = request.param
    return made_up_dirs.get(name) or os.path.join(os.environ["TEST_DATA_DIR"], name)
