"""Test the page capture jobs against a reference implementation that loops over the polls."""

from functools import cache

import pytest

from rxlists.jobs import JOBS
from tests.support.plain_tracking import TrackingReference
from tests.support.tables import assert_rows_equal

get_tracking_reference = cache(TrackingReference)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(TrackingReference, name)]
)
def test_job_matches_reference_implementation(spark, data_dir, name):
    expected = list(getattr(get_tracking_reference(data_dir), name)())

    assert expected
    assert_rows_equal(JOBS[name](spark, data_dir), expected)
