"""Daily runs from the command line: one warehouse serves run after run, and every new row is scored."""

from __future__ import annotations

import pytest

from dailycast.__main__ import main


def test_options_a_job_does_not_take_are_refused():
    with pytest.raises(SystemExit):
        main(["series_summary", "--data", "x", "--as-of", "2026-10-20"])
    with pytest.raises(SystemExit):
        main(["daily_update_stream", "--data", "x"])
