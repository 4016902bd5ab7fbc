"""The command line lists jobs and runs one."""

from __future__ import annotations

import os

import pytest

from roadflow.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_run_writes_a_result(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = str(tmp_path / "out")
    assert main(["run", "link_count", folder, "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_ingest_fills_both_stores(spark, tmp_path):
    topic = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "position_messages.parquet")
    messages = spark.read.parquet(topic)
    messages.write.parquet(str(tmp_path / "landing"))
    args = ["ingest", str(tmp_path / "stores"), str(tmp_path / "progress"), "--landing", str(tmp_path / "landing"), "--available-now"]
    assert main(args) == 0
    assert spark.read.parquet(str(tmp_path / "stores/raw")).count() == messages.count()
    assert spark.read.parquet(str(tmp_path / "stores/changelog")).count() > 0


def test_publish_ingest_and_ask(spark, tmp_path, capsys):
    """From recorded trajectories to answers, once for each kind of store."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    topic = str(tmp_path / "topic")
    assert main(["publish", folder, "--landing", topic]) == 0
    answers = []
    for kind in ([], ["--one-pass"]):
        store = str(tmp_path / f"stores{len(kind)}")
        assert main(["ingest", store, f"{store}-progress", "--landing", topic, "--available-now", *kind]) == 0
        capsys.readouterr()
        assert main(["ask", store, "--start", "01/06/2024 00:00:00", "--end", "02/06/2024 00:00:00"]) == 0
        answers.append(capsys.readouterr().out)
    assert answers[0] == answers[1] and all(q in answers[0] for q in ("least_busy_link", "fastest_link", "longest_trip"))


def test_ingest_needs_one_source():
    for sources in ([], ["--broker", "broker:9092", "--landing", "/data/topic"]):
        with pytest.raises(SystemExit):
            main(["ingest", "/data/stores", "/data/progress", *sources])
