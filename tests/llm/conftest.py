"""Spark session fixtures for the corpus tests."""

import pytest

from daybrief.llm.screening import BLOOM_FILTER_BITS_SETTING
from tests.support import LARGE_DATA_SETTINGS, session_with


@pytest.fixture(scope="session", params=["small", "as_if_large"])
def any_size(request, spark):
    """Return the default session, or one that simulates a large corpus with salted joins and saturated Bloom filters."""
    return (
        spark
        if request.param == "small"
        else session_with(spark, {**LARGE_DATA_SETTINGS, BLOOM_FILTER_BITS_SETTING: 2})
    )
