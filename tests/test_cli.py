"""The command-line entry finds jobs by name."""

import pytest

from clickguard.__main__ import find_job
from clickguard.plans import daily, reports


def test_jobs_are_found_by_name():
    assert find_job("popular_items_report") is reports.popular_items_report
    assert find_job("daily_clickstream_run") is daily.daily_clickstream_run


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
