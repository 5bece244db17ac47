from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from crossdock.functions.text import decoded
from crossdock.plans.loads import shapes
from crossdock.session import build_session
from crossdock.sinks.warehouse import Warehouse
from crossdock.sources.database import Database
from tests.support.tables import assert_same_rows, host_file

# Loads overwrite by file name in the first table and by year in the second. The third is append-only.
TABLE_SCHEMAS = {
    "files": "v:text file_name:text",
    "years": "v:text year:text:4",
    "log": "v:text n:num:3:0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Even with the UI disabled, Spark retains the plans of 1,000 finished queries on the heap.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("crossdock-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    database_log = tmp_path_factory.getbasetemp() / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(database_log))
    return session


@pytest.fixture(scope="module", autouse=True)
def closed_databases():
    """Restart Derby after each module, because it caches every database's pages on the heap."""
    yield
    if session := SparkSession.getActiveSession():
        start_derby = session._jvm.org.apache.derby.jdbc.EmbeddedDriver
        with pytest.raises(Py4JJavaError, match="Derby system shutdown"):
            start_derby().connect("jdbc:derby:;shutdown=true;deregister=false", None)
        start_derby()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def held(spark, out):
    """Return a helper that reads a warehouse table's ``v`` values, sorted and space-separated.

    Given a JDBC URL, it also asserts that the database table has the same rows.
    """

    def read_values(table: str, url: str | None = None) -> str:
        df = Warehouse(spark, str(out / "stage_tables")).table(table)
        if url:
            assert_same_rows(Database(spark, url).read(f"stage.{table}"), df)
        return " ".join(sorted(row.v for row in df.collect()))

    return read_values


@pytest.fixture
def written_plans(monkeypatch) -> list[tuple[str, list[str]]]:
    """Capture the optimized plan and input files of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().optimizedPlan().toString()
        plans.append((plan, writer._df.inputFiles()))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def remote(spark):
    """Return a helper that mounts a local path at a ViewFS URI that only Hadoop can open."""

    def mount_viewfs(path: Path) -> str:
        mount_table = uuid.uuid4().hex
        link_key = f"fs.viewfs.mounttable.{mount_table}.link./mount"
        spark._jsc.hadoopConfiguration().set(link_key, path.parent.as_uri())
        return f"viewfs://{mount_table}/mount/{path.name}"

    return mount_viewfs


@pytest.fixture
def make_tree(tmp_path_factory):
    """Return a factory that creates a directory tree from a mapping of paths to file contents."""

    def create_tree(files: dict[str, bytes]) -> str:
        root = tmp_path_factory.mktemp("raw") / "受信 1+1"
        root.mkdir()
        for name, content in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(content)
        return str(root)

    return create_tree


@pytest.fixture
def fail_lines(monkeypatch):
    """Return a helper that injects a decoding failure for host lines matching a condition."""

    def inject_failure(condition: str) -> None:
        failure = F.when(F.expr(condition), F.raise_error("disk error").cast("string"))
        monkeypatch.setattr(
            shapes, "decoded", lambda raw: failure.otherwise(decoded(raw))
        )

    return inject_failure


@pytest.fixture
def url(spark, tmp_path_factory) -> str:
    """Return the JDBC URL of a new Derby database embedded in Spark's JVM. It opens no port."""
    return f"jdbc:derby:{tmp_path_factory.mktemp('derby') / 'database'};create=true"


@pytest.fixture
def configure(spark):
    """Yield a helper that overrides session settings for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
