"""Smoke tests that run each command with its required flags. Job output is verified in other tests."""

import csv
import inspect
import re
import shutil

import pytest
from pyspark.sql import DataFrame

from reelwise.cli import main
from reelwise.cli.commands import COMMANDS, Group
from reelwise.cli.flags import job_flags
from reelwise.sources.models import ModelStore
from reelwise.sources.snapshot import Snapshot
from tests import odd_rows
from tests.background import start_cases

# All queries share a signature, so only one is run. Imports need source data and are tested separately.
JOBS = {
    f"{group} {name}": job
    for group, entry in COMMANDS.items()
    if isinstance(entry, Group)
    for name, job in entry.commands.items()
    if name != "import" and (group != "query" or name == "recommend_one_user")
}
ARG_VALUES = {
    "user_id": "3",
    "user_ids": "3",
    "movie_ids": "1",
    "cutoff": "2024-01-01",
    "table": "ratings",
    "data_source": "noop",
}
EXTRA_ARGS = {
    "until_caught_up": "--until-caught-up",
    "iterations": "--iterations=1",
    "overwrite": "--overwrite",
    "max_messages": "--max-messages=300",
}


def write_files(directory):
    tables = odd_rows.make_tables()
    directory.mkdir()
    for dataset in ("movies", "links"):
        (directory / f"{dataset}.csv").write_text(
            "\n".join(line for _, line in sorted(tables[f"{dataset}_csv"])), "utf-8"
        )
    for dataset in ("ratings", "tags"):
        with open(
            directory / f"{dataset}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(tables[f"{dataset}_csv"])


@pytest.fixture(scope="module")
def statuses(request, spark, snapshots, tmp_path_factory):
    """Run each command in its own copy of a template directory whose subdirectories are named after the flags."""
    template = tmp_path_factory.mktemp("system")
    copies = tmp_path_factory.mktemp("copies")
    write_files(template / "input_dir")
    assert (
        main(
            [
                "data",
                "load",
                f"--input-dir={template}/input_dir",
                f"--tables-dir={template}/tables_dir",
            ]
        )
        == 0
    )
    ModelStore(spark, f"{template}/model_dir").save(
        Snapshot(spark, snapshots["odd"]).model
    )
    shutil.copytree(snapshots["odd"], template / "data_dir")
    for flag, name in [
        ("activity_topic",) * 2,
        ("prediction_topic",) * 2,
        ("requests_dir", "score_requests"),
    ]:
        (template / flag).mkdir()
        shutil.copy(template / "data_dir" / f"{name}.parquet", template / flag)

    def run_command(command):
        work_dir = shutil.copytree(template, copies / re.sub(r"\W", "_", command))
        if command == "evaluate churn":
            shutil.copytree(work_dir / "model_dir", work_dir / "new_model_dir")
        flag_params = job_flags(JOBS[command])
        flags = {
            flag.name: flag.default is flag.empty or flag.name == "tables_dir"
            for flag in flag_params
        }
        args = [
            f"--{name.replace('_', '-')}={ARG_VALUES.get(name, work_dir / name)}"
            for name in flags
            if flags[name]
        ]
        args += [arg for name, arg in EXTRA_ARGS.items() if name in flags]
        if inspect.signature(JOBS[command]).return_annotation is DataFrame:
            args.append(f"--output={work_dir}/output")
        return main([*command.split(), *args])

    yield from start_cases(request, run_command)


@pytest.mark.parametrize("command", JOBS)
def test_command(command, statuses, request):
    assert statuses[request.node.name].result() == 0
