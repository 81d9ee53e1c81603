import pytest

from foldstack import cli


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())
    assert (
        "Report which attributes have gaps" in help_text
        and "read_cars" not in help_text
    )


def test_unknown_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["car_null_report", "anywhere", "--set", "colour=red"])
    assert "no option 'colour'" in capsys.readouterr().err
