"""The command-line runner lists the jobs and runs one."""

import os

from ipmlens.__main__ import available_jobs, main
from tests.conftest import data_root


def test_jobs_are_listed(capsys):
    jobs = available_jobs()
    assert {"poverty_by_zone", "indicator_profile", "fact_dedupe_latest", "kmeans_clusters"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)
    assert main(["list"]) == 0
    assert "poverty_by_zone:" in capsys.readouterr().out


def test_run_shows_rows(spark, capsys):
    assert main(["run", "poverty_by_zone", os.path.join(data_root(), "sf0.001"), "--show", "5"]) == 0
    assert "zona_desc" in capsys.readouterr().out


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
