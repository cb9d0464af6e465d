"""End-to-end tests that run the CLI against CSV files on disk.

The files, including their malformed lines, are synthetic.
"""

import shlex

import pytest

from reelwise import system
from reelwise.cli import build_parser, main
from reelwise.cli.commands import COMMANDS, Group
from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.plans.loading import load_files
from reelwise.plans.scoring import read_predictions
from reelwise.sources.deliveries import Delivery
from reelwise.sources.models import ModelStore
from reelwise.sources.tables import MOVIES
from reelwise.sources.topics import FileTopic
from tests.comparing import assert_tables_equal, collect_sorted_rows

RATED_PAIRS = [
    (user, movie) for user in range(1, 31) for movie in (1, 2, 3) if (user + movie) % 4
]
FILES = {
    "movies.csv": 'movieId,title,genres\r\n1,Old,X\r\n2,"Élan, ""The""",B|A|B\r\n9,"open,A\r\n3,,\r\n\r\n1,New,A\r\n',
    "links.csv": "movieId,imdbId,tmdbId\n1,0000042,\n",
    "ratings.csv": "userId,movieId,rating,timestamp\n1,1,0.5,5\nx,1,4,5\n1,2,4\n"
    + "".join(f"{user},{movie},{movie + 1},86400\n" for user, movie in RATED_PAIRS),
    "tags.csv": 'userId,movieId,tag,timestamp\n1,2,"two\nlines, ""quoted"" \\",7\n1,2,,7\n',
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command, expanding ``@`` to ``tmp_path``, and asserts its exit status."""
    (tmp_path / "files").mkdir()
    for name, text in FILES.items():
        (tmp_path / "files" / name).write_bytes(text.encode())

    def run_command(command, status=0):
        command = command.replace(
            "--input-dir @/files", "--multiline tags --input-dir @/files"
        )
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
            == status
        )

    return run_command


def expected_documents(spark, model_dir):
    """Return the input row count per user-movie pair, excluding users whose ratings were all held out of training."""
    trained_users = {
        user
        for (user,) in collect_sorted_rows(
            ModelStore(spark, model_dir).load().users, "id"
        )
    }
    assert len(trained_users) >= 25
    row_counts = {(1, 1): 2, (1, 2): 4}
    return [
        (*pair, row_counts.get(pair, 1))
        for pair in RATED_PAIRS
        if pair[0] in trained_users
    ]


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name, entry in COMMANDS.items():
        for args in (
            [[name, subcmd] for subcmd in entry.commands]
            if isinstance(entry, Group)
            else [[name]]
        ):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
            assert f"usage: reelwise {' '.join(args)}" in capsys.readouterr().out


def test_load_reconciles_row_counts_and_is_idempotent(spark, run, tables, tmp_path):
    for report in ("first", "second"):
        run(f"data load --input-dir @/files --tables-dir @/tables --output @/{report}")
        assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{report}")) == [
            ("links", 2, 1, 0, 1),
            ("movies", 7, 3, 1, 3),
            ("ratings", len(RATED_PAIRS) + 4, 3, 1, len(RATED_PAIRS)),
            ("tags", 3, 2, 0, 1),
        ]
    assert collect_sorted_rows(tables.open("movies").read()) == [
        (1, "New", ["A"]),
        (2, 'Élan, "The"', ["A", "B"]),
        (3, None, None),
    ]
    assert collect_sorted_rows(tables.open("links").read()) == [(1, 42, None)]
    assert collect_sorted_rows(tables.open("tags").read()) == [
        (1, 2, 'two\nlines, "quoted" \\', 7)
    ]
    assert collect_sorted_rows(tables.open("rejected_ratings").read()) == [
        ("1,2,4", "misshapen", 1),
        (
            '{"user_id":"userId","movie_id":"movieId","rating":"rating","epoch_s":"timestamp"}',
            "bad_user_id",
            1,
        ),
        ('{"user_id":"x","movie_id":"1","rating":"4","epoch_s":"5"}', "bad_user_id", 1),
    ]


def test_movie_deduplication_keeps_last_line_across_file_splits(
    run, tables, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "catalogue").mkdir()
    (tmp_path / "catalogue" / "movies.csv").write_text(
        "".join(f"{n % 2},Edition {n},A\n" for n in range(300))
    )
    run("data load --input-dir @/catalogue --tables-dir @/tables")
    assert collect_sorted_rows(tables.open("movies").read(), "movie_id", "title") == [
        (0, "Edition 298"),
        (1, "Edition 299"),
    ]


def test_train_recommend_score_and_stream_end_to_end(spark, run, tmp_path, capsys):
    storage_args = "--tables-dir @/tables --model-dir @/model"
    run("data load --input-dir @/files --tables-dir @/tables")
    run(f"model train {storage_args} --rank 2 --iterations 3")
    assert "hold-out RMSE: 0.0" in capsys.readouterr().out
    run(f"model train {storage_args}", status=1)
    assert "exists" in capsys.readouterr().err

    run(f"recommend user {storage_args} --user-id 3 --k 2 --output @/list")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/list"), "user_id", "rank", "movie_id"
    ) == [(3, 1, 3), (3, 2, 2)]
    run("score movies --model-dir @/model --user-id 3 --movie-ids 1 77")
    assert "cold_movie" in capsys.readouterr().out

    run("data backfill --input-dir @/files --activity-topic @/activity")
    stream_args = "--prediction-topic @/predictions --until-caught-up --checkpoint"
    run(
        f"stream predict {storage_args} --activity-topic @/activity {stream_args} @/predicting"
    )
    run(
        f"stream forward --data-source json --option path=@/documents {stream_args} @/forwarding"
    )
    documents = (
        spark.read.json(f"{tmp_path}/documents").groupBy("user_id", "movie_id").count()
    )
    assert collect_sorted_rows(documents) == expected_documents(
        spark, f"{tmp_path}/model"
    )


def test_restarted_file_watcher_publishes_only_new_files(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, line in [
        ("ratings-1.csv", "1,2,4.5,0"),
        ("tags-1.csv", "1,2,fun,x"),
        ("ratings-2.csv", "1,2,4.5,0"),
    ]:
        (tmp_path / "inbox" / name).write_text(
            f"userId,movieId,value,timestamp\n{line}\n"
        )
        run(
            "stream publish-files --input-dir @/inbox --activity-topic @/topic --checkpoint @/state --until-caught-up"
        )
    rating_key = "1|2|4.5|1970-01-01 00:00:00|rate"
    messages = collect_sorted_rows(
        FileTopic(spark, f"{tmp_path}/topic").read(), "msg_offset", "msg_key"
    )
    assert messages == [(1, rating_key), (2, "1|2|fun|tag"), (3, rating_key)]


def test_pipeline_resumes_after_failure_without_duplicates(
    spark, run, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(system, "archive_messages", lambda *_: 1 / 0)
        system.run_from_files(
            Delivery(spark, f"{tmp_path}/files", multiline=("tags",)),
            f"{tmp_path}/system",
        )
    run("run-all --input-dir @/files --work-dir @/system --output @/result")
    pairs = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "user_id", "movie_id", "n_documents"
    )
    assert pairs == expected_documents(spark, f"{tmp_path}/system/model")


@pytest.mark.parametrize(
    ("user_value", "version"),
    [(1.0, 1), (0.2, 2)],
    ids=["exact model stays", "poor model goes"],
)
def test_nightly_refresh_serves_the_better_model(
    spark, run, table, tables, tmp_path, user_value, version
):
    users = table(VECTOR_SCHEMA, [(user, [user_value]) for user in range(1, 31)])
    movies = table(VECTOR_SCHEMA, [(movie, [movie + 1.0]) for movie in (1, 2, 3)])
    store = ModelStore(spark, f"{tmp_path}/model")
    store.save(FactorModel(users, movies, 1))
    load_files(Delivery(spark, f"{tmp_path}/files"), tables, MOVIES)
    run(
        "nightly --input-dir @/files --tables-dir @/tables --model-dir @/model --iterations 2"
    )
    assert store.version() == version
    unrated = [
        (user, movie)
        for user in range(1, 31)
        for movie in (1, 2, 3)
        if (user, movie) not in RATED_PAIRS
    ]
    assert (
        collect_sorted_rows(
            tables.open("recommendations").read(), "user_id", "movie_id"
        )
        == unrated
    )


def test_table_round_trips_through_export_and_import(spark, run, tables, tmp_path):
    source_args = "--table ratings --data-source orc --option path=@/outside"
    run("data load --input-dir @/files --tables-dir @/tables")
    run(f"data export --tables-dir @/tables {source_args} --rename rated_at=timestamp")
    run(f"data import --tables-dir @/copy {source_args} --rename timestamp=rated_at")
    run("data compact --tables-dir @/copy --table ratings")
    run("data show --tables-dir @/copy --table ratings --output @/shown")
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/shown"), tables.open("ratings").read()
    )


def test_training_and_stream_scoring_read_external_tables_in_place(
    spark, run, table, tmp_path
):
    rows = [(str(user), movie, movie + 1.0, None) for user, movie in RATED_PAIRS]
    table(
        "user_id string, movie_id int, rating double, timestamp timestamp", rows
    ).write.orc(f"{tmp_path}/outside")
    (tmp_path / "movies.json").write_text(
        '{"movie_id":2,"title":"T","genres":["B","A"]}'
    )
    storage_args = "--tables-dir @/tables --model-dir @/model"
    run(
        f"model train {storage_args} --ratings-source orc --ratings-option path=@/outside --ratings-rename timestamp=rated_at"
    )
    run("data backfill --input-dir @/files --activity-topic @/activity")
    stream_args = "--activity-topic @/activity --prediction-topic @/predictions --until-caught-up --checkpoint @/state"
    run(
        f"stream predict {storage_args} {stream_args} --movies-source json --movies-option path=@/movies.json"
    )
    predictions = read_predictions(FileTopic(spark, f"{tmp_path}/predictions"))
    assert collect_sorted_rows(
        predictions.select("movie_id", "title", "genres").distinct()
    ) == [(2, "T", ["A", "B"])]
    assert not {"ratings", "movies"} & {
        path.name for path in (tmp_path / "tables").iterdir()
    }


def test_import_quarantines_invalid_keys_and_deduplicates_genres(run, tables, tmp_path):
    rows = [
        '{"movie_id":"1","title":"T","genres":["B",null,"A","B"]}',
        '{"movie_id":"x","title":"U"}',
    ]
    (tmp_path / "outside.json").write_text("\n".join(rows))
    run(
        "data import --tables-dir @/tables --table movies --data-source json --option path=@/outside.json"
    )
    assert collect_sorted_rows(tables.open("movies").read()) == [(1, "T", ["A", "B"])]
    assert collect_sorted_rows(tables.open("rejected_movies").read()) == [
        (rows[1], "bad_movie_id", 1)
    ]


def test_missing_directory_fails_instead_of_returning_empty_result(run, capsys):
    run("report movie-trend --tables-dir @/nowhere", status=1)
    run("data load --input-dir @/nowhere --tables-dir @/tables", status=1)
    run("recommend all-users --model-dir @/nowhere", status=1)
    assert capsys.readouterr().err.count("nowhere holds no") == 3
