"""Readers for directories of delivered CSV files. Every line is read as text; validation is left to the loaders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelwise.functions.text import csv_fields, csv_records, is_csv_record, matches
from reelwise.session import inline_table
from reelwise.sources.files import Location

# Maps each activity file's header fields, in order, to internal column names.
COLUMNS = {
    "ratings": {
        "userId": "user_id",
        "movieId": "movie_id",
        "rating": "rating",
        "timestamp": "epoch_s",
    },
    "tags": {
        "userId": "user_id",
        "movieId": "movie_id",
        "tag": "tag_text",
        "timestamp": "epoch_s",
    },
}


def _row_position() -> Column:
    """Return a sort key that preserves source row order regardless of how Spark splits the files."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )


@dataclass(frozen=True)
class Delivery:
    """A directory of UTF-8 files or subdirectories named ``ratings*``, ``tags*``, ``movies*`` and ``links*``.

    By default each line is one record, so large files can be split across tasks. ``multiline`` lists the datasets
    (ratings or tags) whose quoted fields may contain line breaks. Those files are not splittable, so deliver the
    data as many smaller files. In both modes, an unclosed quote affects only its own line.

    Any line ending terminates a ``movies`` or ``links`` record, unless ``crlf_only`` limits the separator to CRLF.
    """

    spark: SparkSession
    folder: str
    multiline: tuple[str, ...] = ()
    crlf_only: bool = False

    def has(self, dataset: str) -> bool:
        """Return whether any files were delivered for ``dataset``."""
        return bool(self._paths(dataset))

    def require_any(self, *datasets: str) -> None:
        """Raise if none of ``datasets`` has any files, which usually means the directory is wrong."""
        if not any(map(self.has, datasets)):
            raise FileNotFoundError(
                f"{self.folder} holds no files of {' or '.join(datasets)}"
            )

    def records(self, dataset: str) -> DataFrame:
        """Read all ``ratings`` or ``tags`` rows, including headers and blank lines; empty if there are no files.

        ``misshapen`` holds the raw text of a malformed record, and ``position`` a hash of the row's source position.
        The header is optional, but a header with reordered columns fails the job.
        """
        if not self.has(dataset):
            fields = ", ".join(
                f"{name} string" for name in [*COLUMNS[dataset].values(), "misshapen"]
            )
            return inline_table(self.spark, [], f"{fields}, position bigint")
        return self._decode(
            self.spark.read, dataset, self._paths(dataset), F.xxhash64(_row_position())
        )

    def watch(
        self, dataset: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream ``ratings`` or ``tags`` rows, reading at most ``max_files_per_trigger`` new files per batch."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._decode(
            reader, dataset, f"{self.folder}/{dataset}*", position=F.lit(0)
        ).drop("position")

    def lines(self, dataset: str) -> DataFrame:
        """Read all ``movies`` or ``links`` lines, including headers, as ``position`` and ``line_text``."""
        raw_df = self.spark.read.text(
            self._paths(dataset), lineSep="\r\n" if self.crlf_only else None
        )
        return raw_df.select(
            _row_position().alias("position"), F.col("value").alias("line_text")
        )

    def _decode(
        self,
        reader: DataFrameReader | DataStreamReader,
        dataset: str,
        paths: str | list[str],
        position: Column,
    ) -> DataFrame:
        column_names = list(COLUMNS[dataset].values())
        line = F.col("value")
        raw_df = reader.text(paths, wholetext=dataset in self.multiline).select(
            line, position.alias("position")
        )
        if dataset in self.multiline:
            raw_df = raw_df.select(
                "position",
                F.posexplode(csv_records(line, len(column_names))).alias(
                    "row", "value"
                ),
            )
            raw_df = raw_df.withColumn("position", F.xxhash64("position", "row"))
        error_message = F.format_string(
            f"expected the header {','.join(COLUMNS[dataset])}, got %s", line
        )
        checked_line = F.when(
            _is_reordered_header(line, dataset), F.raise_error(error_message)
        ).otherwise(line)
        malformed_line = F.when(~is_csv_record(line, len(column_names)), line)
        # A generator expression prevents the optimiser from re-parsing the line for every field.
        parsed_df = raw_df.withColumn(
            "fields", F.explode_outer(F.array(csv_fields(checked_line, column_names)))
        )
        return parsed_df.select(
            "fields.*", malformed_line.alias("misshapen"), "position"
        )

    def _paths(self, dataset: str) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in Location(self.spark, self.folder).names()
            if name.startswith(dataset)
        ]


def _is_reordered_header(line: Column, dataset: str) -> Column:
    """Check whether a line holds the expected column names, in any common spelling, but in the wrong order."""
    patterns = [f'"?(?i:{name.replace("Id", "_?id")})"?' for name in COLUMNS[dataset]]
    return matches(
        line, ",".join([f"(?:{'|'.join(patterns)})"] * len(patterns))
    ) & ~matches(line, ",".join(patterns))
