import pytest

from tillhouse.sources.broker import FolderBroker


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")
