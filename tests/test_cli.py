"""The command-line runner's report list and argument checks."""

from __future__ import annotations

import pytest

from lanstat.__main__ import main, report_names


def test_report_names_cover_the_dashboard_pages():
    names = report_names()
    for name in ("population_by_municipality", "vehicles_per_capita", "all_county_reports", "stream_population_upsert"):
        assert name in names


def test_county_option_is_refused_for_reports_without_one(capsys):
    with pytest.raises(SystemExit):
        main(["cube_completeness", "/nowhere", "--county", "Norra"])
    assert "does not take a county" in capsys.readouterr().err
