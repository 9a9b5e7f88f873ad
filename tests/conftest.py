import os

import pytest

from tallyhouse.operators import thinning
from tallyhouse.operators.ordered import MIN_SLICE_ROWS
from tallyhouse.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Process larger test inputs in tasks instead of inlining them in the plan as local relations.
        "spark.sql.execution.arrow.localRelationThreshold": "64k",
        # A half-hour offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def short_slices():
    """Lower the minimum slice size so downsampling splits short test runs as it does long production runs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(thinning, "MIN_SLICE_READINGS", MIN_SLICE_ROWS)
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Return the path of a job output directory that does not exist yet."""
    return str(tmp_path / "out")


def _tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
