import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock import storage
from tallydock.runs import Job
from tallydock.schemas import TABLES
from tallydock.session import build_session
from tallydock.sinks.catalog import create_database
from tests import awkward

# Each example runs a Spark job, so use few examples and batch many cases into each.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    mount_dir = tmp_path_factory.mktemp("mounted")
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Mount ViewFs to test against a scheme other than `file:`, as on a cluster.
        "spark.hadoop.fs.viewfs.mounttable.store.link./data": mount_dir.as_uri(),
    }
    session = build_session("tallydock-tests", "local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


@pytest.fixture(scope="session")
def frame(spark):
    return lambda rows, schema: spark.createDataFrame(
        make_arrow_table(rows, schema), schema
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.TABLES.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{storage.unique_name()}"
    create_database(spark, name, str(tmp_path / "database"))
    return name


@pytest.fixture
def job(spark, tmp_path):
    return Job(spark, "test", str(tmp_path / "state"))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes objects to the test bucket and returns the bucket path."""

    def put_objects(objects):
        for key, content in objects.items():
            path = tmp_path / "bucket" / key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "bucket")

    return put_objects


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to the test feed and returns its directory."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_batch(rows, schema):
        pq.write_table(
            make_arrow_table(rows, schema),
            feed_dir / f"{len(os.listdir(feed_dir))}.parquet",
        )
        return str(feed_dir)

    return write_batch
