"""Settings of jobs given on the command line."""

import datetime

import pytest

from cartwise.__main__ import job_settings
from cartwise.jobs import JOBS


def test_settings_that_a_job_does_not_take_are_refused():
    with pytest.raises(ValueError, match="since"):
        job_settings(JOBS["country_line_counts"], {"since": "2024-10-01"})
