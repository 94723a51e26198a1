"""The command line runs a job and saves its result as a new version."""

import os

import pytest

from fleethealth.__main__ import main

from .compare import data_dir


def test_cli_counts_and_saves(spark, scratch, capsys):
    main(["tasks.task_authorization", data_dir("sf0.001")])
    assert "task_authorization:" in capsys.readouterr().out
    main(["risk.rpn_priority", data_dir("sf0.001"), "--save", f"{scratch}/out"])
    main(["risk.rpn_priority", data_dir("sf0.001"), "--save", f"{scratch}/out"])
    assert sorted(os.listdir(f"{scratch}/out")) == ["v=00000001", "v=00000002"]
    assert spark.read.parquet(f"{scratch}/out/v=00000002").count() == \
        spark.read.parquet(os.path.join(data_dir("sf0.001"), "fmea_ratings.parquet")).count()


def test_cli_rejects_unknown_modules():
    with pytest.raises(SystemExit):
        main(["nowhere.job", "/tmp"])
