"""Test the CLI by running it as a subprocess from outside the repository."""

import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

from tierlake import cli

SUBMIT_SCRIPT = Path(__file__).resolve().parents[1] / "submit_job.py"
TIMEOUT_SECONDS = 180


@pytest.fixture
def start(tmp_path):
    """Yield a function that starts CLI subprocesses in ``tmp_path``, and kill them on teardown."""
    processes = []

    def start_process(*args: str) -> subprocess.Popen:
        conf_args = [
            "--conf",
            "spark.master=local[2]",
            "--conf",
            "spark.sql.shuffle.partitions=2",
        ]
        command = [
            sys.executable,
            SUBMIT_SCRIPT,
            *args,
            f"--output={tmp_path}/lake",
            *conf_args,
        ]
        processes.append(subprocess.Popen(command, cwd=tmp_path))
        return processes[-1]

    yield start_process
    for process in processes:
        process.kill()


@pytest.fixture
def film_inputs(tmp_path) -> str:
    (tmp_path / "ratings.csv").write_text(
        "user_id,movie_id,rating,rated_at\n1,1,4.5,1700000000\n"
    )
    (tmp_path / "movies.csv").write_text("movie_id,title,genres\n1,Dawn (1999),drama\n")
    return str(tmp_path)


def test_every_command_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.JOBS) + len(cli.STREAMS) + len(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_successful_job_exits_with_0(start, film_inputs, tmp_path):
    assert start("run", "films", "--input", film_inputs).wait(TIMEOUT_SECONDS) == 0
    (output_file,) = (tmp_path / "lake/gold/csv/top_films_per_genre").glob("*.csv")
    assert output_file.read_text().splitlines()[1:] == ["drama,1,1,Dawn (1999),4.5,1"]


def test_missing_input_exits_with_1(start, tmp_path):
    assert start("run", "films", "--input", str(tmp_path)).wait(TIMEOUT_SECONDS) == 1
    assert not (tmp_path / "lake").exists()


def test_interrupted_job_exits_with_130(start, film_inputs, tmp_path):
    process = start("run", "films", "--input", film_inputs)
    deadline = time.monotonic() + TIMEOUT_SECONDS
    while not (tmp_path / "lake").exists() and time.monotonic() < deadline:
        time.sleep(0.1)
    process.send_signal(signal.SIGINT)
    assert process.wait(TIMEOUT_SECONDS) == 130
