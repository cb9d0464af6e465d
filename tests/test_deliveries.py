"""CSV ingestion accounts for every input line. The files, including their malformed lines, are synthetic."""

import pytest

from reelwise.plans.loading import load_delivery, parse_tags
from reelwise.sources.deliveries import Delivery
from tests.comparing import collect_sorted_rows

HEADER = "userId,movieId,tag,timestamp"
BOTH_READERS = pytest.mark.parametrize(
    "multiline", [(), ("tags",)], ids=["by line", "multiline"]
)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_delivery(text, multiline=()):
        (tmp_path / "tags.csv").write_bytes(text.encode())
        return Delivery(spark, str(tmp_path), multiline)

    return write_delivery


@BOTH_READERS
def test_only_the_row_with_an_unclosed_quote_is_rejected(deliver, tables, multiline):
    lines = [
        f'{user},1,"open,5' if user == 10 else f'{user},1,"a, b",5'
        for user in range(1000)
    ]
    report = load_delivery(
        deliver("\n".join([HEADER, *lines]), multiline), tables
    ).filter("table_name = 'tags'")
    assert collect_sorted_rows(report) == [("tags", 1001, 2, 0, 999)]
    assert ('10,1,"open,5', "misshapen", 1) in collect_sorted_rows(
        tables.open("rejected_tags").read()
    )


@BOTH_READERS
def test_headerless_file_keeps_first_row_and_flags_blank_lines(deliver, multiline):
    parsed = parse_tags(
        deliver("\N{BOM}1,2,first,5\r\n\r\n1,2,last,5\r\n", multiline).records("tags")
    )
    assert collect_sorted_rows(parsed, "tag_text", "reason") == [
        (None, "misshapen"),
        ("first", None),
        ("last", None),
    ]


@BOTH_READERS
def test_reordered_header_fails_load_before_any_write(deliver, tables, multiline):
    with pytest.raises(
        Exception,
        match="expected the header userId,movieId,tag,timestamp, got movie_id",
    ):
        load_delivery(
            deliver("movie_id,user_id,tag,timestamp\n7,1,fun,5\n", multiline), tables
        )
    with pytest.raises(FileNotFoundError):
        tables.open("tags")


def test_quoted_line_endings_are_preserved(deliver):
    delivery = deliver(
        f'{HEADER}\r\n1,2,"a\r\nb",5\r\n1,2,"a\nb",5\r\n1,2,"a\rb","5"\r\n',
        multiline=("tags",),
    )
    assert collect_sorted_rows(
        delivery.records("tags").filter("epoch_s = '5'"), "tag_text"
    ) == [("a\nb",), ("a\r\nb",), ("a\rb",)]


def test_large_file_is_split_across_partitions(deliver, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    records = deliver("".join(f"{user},1,fun,5\n" for user in range(1000))).records(
        "tags"
    )
    assert records.selectExpr("spark_partition_id()").distinct().count() > 4
    assert collect_sorted_rows(records.selectExpr("int(user_id)")) == [
        (user,) for user in range(1000)
    ]
