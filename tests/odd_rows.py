"""A small test snapshot covering as many edge cases as possible.

All titles, tags and malformed messages are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 7, 7, tzinfo=UTC)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LINE_FIELDS = {"line_no": _ID, "line_text": _TEXT}
_TOPIC_FIELDS = {
    "msg_offset": _ID,
    "msg_key": _TEXT,
    "msg_value": _TEXT,
    "arrived_at": _TIME,
}
_VECTOR_FIELDS = {"id": _ID, "features": pa.list_(pa.float32())}
SCHEMAS = {
    "ratings": {
        "user_id": _ID,
        "movie_id": _ID,
        "rating": pa.float32(),
        "rated_at": _TIME,
    },
    "movie_tags": {
        "user_id": _ID,
        "movie_id": _ID,
        "tag_text": _TEXT,
        "tagged_at": _TIME,
    },
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": pa.list_(_TEXT)},
    "ratings_csv": dict.fromkeys(["userid", "movieid", "rating", "epoch_s"], _TEXT),
    "tags_csv": dict.fromkeys(["userid", "movieid", "tag_text", "epoch_s"], _TEXT),
    "movies_csv": _LINE_FIELDS,
    "links_csv": _LINE_FIELDS,
    "activity_topic": _TOPIC_FIELDS,
    "prediction_topic": _TOPIC_FIELDS,
    "user_factors": _VECTOR_FIELDS,
    "movie_factors": _VECTOR_FIELDS,
    "score_requests": {"user_id": _ID, "movie_id": _ID},
}

USERS = [*range(40), 2**31, 2**40, 10**18 - 1, 2**63 - 1, -5, -(2**63)]
MOVIES = [*range(1, 19), 2**35, 0, -1]
GENRES = [
    ["Drama"],
    ["Action", "Drama"],
    ["(no genres listed)"],
    None,
    [],
    ["Drama", "drama"],
    ["Comedy", "Émotion"],
]
TITLES = [
    "Quiet Harbour (1999)",
    'The "Last", One (2004) ',
    None,
    "Über\\Land 🎬 (1950)",
    "No Year",
    "(12345)",
    "",
]
TAGS = [
    "fun",
    "Fun",
    " fun ",
    " ",
    "\tfun",
    "é",
    "é",
    'a,"b"|c\\',
    "null",
    "4.5",
    "🎬",
    "￮",
    "a\nb",
    "x" * 9000,
]
TAGS += ["a\rb", "\x00a\x01", "\ufeffa\u2028"]
BAD_IDS = [None, "", " 1", "1 ", "1\n", "-1", "+1", "1.0", "1e1", "x", "١", "1" * 19]
BAD_RATINGS = [
    None,
    "",
    "4,5",
    "NaN",
    "10",
    "-1",
    "0.25",
    "4.",
    ".5",
    " 4",
    "4e0",
    "3.75",
]
BAD_EPOCHS = [None, "", "0", "9999999999", "1720000000000", "2024-07-01", "-5"]
BAD_TIMES = [
    None,
    "",
    "12:20",
    "2024-02-30 10:00:00",
    "2024-07-07T10:00:00",
    "2024-7-7 1:2:3",
    "2024-07-07 24:00:00",
]
EDGE_CASE_TIMES = [
    "1969-12-31 23:59:59",
    "1600-01-01 00:00:00",
    "2999-01-01 00:00:00",
    "2024-02-29 00:00:00",
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[1,2]",
    "[{}]",
    '{"user_id":"1"',
    "{'a':'1'}",
    "{}{}",
    "{} x",
]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate vectors in steps of 0.25 so many scores tie. The first is zero and the next three are identical."""
    vectors = [[rng.randint(-4, 6) / 4 for _ in range(10)] for _ in ids]
    return list(zip(ids, [[0.0] * 10, vectors[3], vectors[3], *vectors[3:]]))


def _records(
    rng: random.Random, header: tuple, valid_values: list[str], edge_case_values: list
) -> list[tuple]:
    def make_record(user_id=None, value=None):
        epoch_seconds = int(START.timestamp()) + rng.randint(-1, 1)
        return (
            user_id or str(rng.choice(USERS)),
            str(rng.choice(MOVIES)),
            value or rng.choice(valid_values),
            str(epoch_seconds),
        )

    rows = [
        header,
        *(make_record() for _ in range(150)),
        *(make_record("003") for _ in range(60)),
        header,
        (None,) * 4,
    ]
    rows += [(text, "1", valid_values[0], "5") for text in BAD_IDS] + [
        ("1", text, valid_values[0], "5") for text in BAD_IDS
    ]
    rows += [
        ("2", str(i), text, "1900000000") for i, text in enumerate(edge_case_values)
    ]
    rows += [("4", str(i), valid_values[0], text) for i, text in enumerate(BAD_EPOCHS)]
    return rows + rows[:20]


def _lines(header: str, suffixes: list[str]) -> list[tuple]:
    lines = [
        header,
        "",
        " ",
        ",,",
        "1",
        "1,a",
        "1,a,b,c",
        '1,"open,b',
        '1,a"b,c',
        '1,"a"b,c',
        " 1,a,b",
        "-1,a,b",
    ]
    lines += [
        f"{movie_id},{suffix}" for movie_id, suffix in enumerate(suffixes, start=2)
    ]
    lines += [
        f'"0077",{suffixes[0]}',
        f"77,{suffixes[1]}",
        f"2,{suffixes[-1]}",
        "2,too few",
    ]
    return list(reversed(list(enumerate(lines, start=1))))


def _log(
    rng: random.Random, timestamped_messages: list[tuple], edge_cases: list
) -> list[tuple]:
    """Build topic rows in random order, including malformed messages and duplicate deliveries."""
    messages = [
        *timestamped_messages,
        *((payload, START) for payload in [*edge_cases, *INVALID_JSON_OBJECTS, "{}"]),
    ]
    messages += rng.sample(messages, 25)
    rng.shuffle(messages)
    return [
        (3 * i, None, payload, arrived_at)
        for i, (payload, arrived_at) in enumerate(messages)
    ]


def _make_activity(rng: random.Random) -> list[tuple]:
    def make_event(**overrides) -> str:
        fields = {
            "user_id": "1",
            "movie_id": "2",
            "value": "4.0",
            "timestamp": "2024-07-07 00:00:00",
        }
        fields = {**fields, "event_type": "rate", **overrides}
        return json.dumps(
            {name: value for name, value in fields.items() if value is not None}
        )

    timestamped_messages = []
    for i in range(300):
        # A third of the events share one hot (user, movie) key. Times and delays fall on or near the jobs' thresholds.
        user_id, movie_id = (
            (3, 1)
            if i % 3 == 0
            else (rng.choice(USERS), rng.choice([1, *MOVIES[:6], 77, 2**35]))
        )
        event_time = START + timedelta(
            minutes=30 * rng.randrange(100), seconds=rng.choice([0, 0, 1])
        )
        delay = timedelta(
            seconds=rng.choice([-1, 0, 0, 60, 60.5, 61, 3600, 86400, 86400.5, 86401])
        )
        event_type, value = (
            ("tag", rng.choice(TAGS))
            if i % 7 == 0
            else ("rate", rng.choice(["0.5", "0.5", "1", "5.0"]))
        )
        fields = {
            "value": value,
            "timestamp": f"{event_time:%Y-%m-%d %H:%M:%S}",
            "event_type": event_type,
        }
        timestamped_messages.append(
            (
                make_event(user_id=str(user_id), movie_id=str(movie_id), **fields),
                event_time + delay,
            )
        )
    edge_cases = [
        make_event(user_id=text) for text in [*BAD_IDS, "007", 7, -7, 7.5, True, [7]]
    ]
    edge_cases += [
        make_event(movie_id=str(i), value=text)
        for i, text in enumerate([*BAD_RATINGS, 4, 4.5])
    ]
    edge_cases += [
        make_event(movie_id=str(i), timestamp=text)
        for i, text in enumerate([*BAD_TIMES, *EDGE_CASE_TIMES])
    ]
    edge_cases += [
        make_event(event_type=event_type) for event_type in (None, "RATE", "view", "")
    ]
    edge_cases += [make_event(event_type="tag", value=text) for text in (None, "", 4.5)]
    return _log(
        rng,
        timestamped_messages,
        [
            *edge_cases,
            f" {make_event()}\n",
            make_event(extra={"user_id": "9"}),
            make_event() + "}",
            f"[{make_event()}]",
        ],
    )


def _predictions(rng: random.Random) -> list[tuple]:
    def make_prediction(**overrides) -> str:
        return json.dumps(
            {
                "user_id": 1,
                "movie_id": 2,
                "prediction": 4,
                "title": "T",
                "genres": ["B", "A"],
                **overrides,
            }
        )

    timestamped_messages = []
    for i in range(200):
        user_id, movie_id = (
            (3, 1) if i % 3 == 0 else (rng.choice(USERS), rng.choice(MOVIES[:6]))
        )
        score = rng.choice([-0.25, 0.5, 3.999, 4.0, 5.0, 7.25, 1e-7])
        title = rng.choice(TITLES)
        payload = make_prediction(
            user_id=user_id,
            movie_id=movie_id,
            prediction=score,
            title=title,
            genres=rng.choice(GENRES),
        )
        timestamped_messages.append(
            (payload, START + timedelta(minutes=30 * rng.randrange(-48, 100)))
        )
    edge_cases = [
        make_prediction(user_id=value) for value in (None, "1", 1.5, 2**63, True, [1])
    ]
    edge_cases += [
        make_prediction(movie_id=i, prediction=value)
        for i, value in enumerate([None, "NaN", "4.5", [4], 1e12])
    ]
    edge_cases += [
        make_prediction(user_id=50 + i, title=value)
        for i, value in enumerate([7, True, ["T"], {"a": 1}])
    ]
    genre_lists = ["A", ["A", "A"], ["A", 1], [1], ["A", None], [["A"]], {"A": 1}]
    edge_cases += [
        make_prediction(user_id=60 + i, genres=value)
        for i, value in enumerate(genre_lists)
    ]
    return _log(rng, timestamped_messages, edge_cases)


def make_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    ratings = (
        [n / 2 for n in range(1, 11)] * 3
        + [4.0, 4.5, 5.0] * 4
        + [None, 0.0, 3.25, 10.0, -1.0, float("nan")]
    )
    timestamps = [START + timedelta(seconds=n) for n in (-1, 0, 1)] + [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    timestamps += [
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, microseconds=-1)
        for days in (-400, -31, 0, 60)
    ]
    rating_keys = [
        (user_id, movie_id)
        for user_id in USERS[1:]
        for movie_id in MOVIES
        if user_id == 3 or movie_id < 3 or rng.random() < 0.25
    ]
    tag_keys = sorted(
        {
            (rng.choice(USERS), rng.choice([1, 1, *MOVIES, 99]), rng.choice(TAGS))
            for _ in range(250)
        }
    )
    movie_suffixes = [
        '"A, ""B""",Drama|Action|Drama',
        ",",
        '"",|',
        " spaced , a| a",
        "back\\slash,é|z|Z",
    ]
    movie_suffixes += ['"two\nlines",Drama', '"x\\",(no genres listed)']
    edge_case_tags = [None, "", '"', "\\", "#", "a\r\nb"]
    requests = [
        (rng.choice([None, 3, 3, 5, *USERS]), rng.choice([None, 99, *MOVIES]))
        for _ in range(150)
    ]
    return {
        "ratings": [
            (*key, rng.choice(ratings), rng.choice(timestamps)) for key in rating_keys
        ],
        "movie_tags": [(*key, rng.choice(timestamps)) for key in tag_keys],
        "movies": [
            (movie_id, TITLES[i % 7], GENRES[i * 3 % 7])
            for i, movie_id in enumerate([*MOVIES, 500])
            if movie_id != 4
        ],
        "ratings_csv": _records(
            rng,
            ("userId", "movieId", "rating", "timestamp"),
            ["0.5", "3", "4.50"],
            BAD_RATINGS,
        ),
        "tags_csv": _records(
            rng, ("userId", "movieId", "tag", "timestamp"), TAGS, edge_case_tags
        ),
        "movies_csv": _lines("movieId,title,genres", movie_suffixes),
        "links_csv": _lines(
            "movieId,imdbId,tmdbId",
            ["0000042,", '"7","8"', "tt1,-2", " 1,1.0", f"{'9' * 19},0"],
        ),
        "activity_topic": _make_activity(rng),
        "prediction_topic": _predictions(rng),
        "user_factors": _vectors(
            rng,
            [user_id for user_id in [*USERS, 700] if user_id not in (5, 6, 7, 2**40)],
        ),
        "movie_factors": _vectors(
            rng, [movie_id for movie_id in [600, *MOVIES, 77] if movie_id not in (5, 6)]
        ),
        "score_requests": requests,
    }


def write_snapshot(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write one Parquet file per snapshot table. Tables missing from `tables` are written empty."""
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
