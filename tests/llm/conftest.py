"""A local Spark session for the corpus operators."""

from __future__ import annotations

import tempfile

import pytest

from deskpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="corpus-test-")
    return build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": f"{folder}/warehouse", "spark.driver.memory": "4g"})
