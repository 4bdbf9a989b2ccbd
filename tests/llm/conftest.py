"""The Spark session of the corpus tests."""

from __future__ import annotations

import pytest

from contango.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="contango-tests")
