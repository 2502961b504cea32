import inspect

from tripflow import jobs
from tripflow.__main__ import job_names, main


def test_every_listed_job_takes_a_session_and_a_folder():
    names = job_names()
    assert "monthly_zone_revenue" in names and "nightly_trip_refresh" in names
    for n in names:
        params = list(inspect.signature(getattr(jobs, n)).parameters)
        assert params[:2] == ["spark", "data_dir"]
    assert not any(n.startswith("_") for n in names)


def test_listing_without_arguments(capsys):
    assert main([]) == 0
    out = capsys.readouterr().out.split()
    assert out == job_names()
