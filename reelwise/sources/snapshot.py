"""A snapshot of the service's data: a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise.model.factors import VECTOR_SCHEMA, FactorModel
from reelwise.sources.connectors import Connector
from reelwise.sources.tables import MOVIES, RATINGS, TAGS, TableSpec
from reelwise.sources.topics import FileTopic

_LINES_SCHEMA = "line_no bigint, line_text string"
_ID_NAMES = {"userid": "user_id", "movieid": "movie_id"}


@dataclass(frozen=True)
class Snapshot:
    """Reads each table with its declared schema and the column names that the jobs expect."""

    spark: SparkSession
    folder: str
    model_rank: int = 10

    @property
    def ratings(self) -> DataFrame:
        """The current rating for each user-movie pair."""
        return self._read("ratings", RATINGS.schema)

    @property
    def tags(self) -> DataFrame:
        """Free-text tags that users applied to movies."""
        return self._read("movie_tags", TAGS.schema)

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue."""
        return self._read("movies", MOVIES.schema)

    @property
    def rating_records(self) -> DataFrame:
        """Raw ratings awaiting ingestion, as string columns."""
        schema = "userid string, movieid string, rating string, epoch_s string"
        return self._read("ratings_csv", schema).withColumnsRenamed(_ID_NAMES)

    @property
    def tag_records(self) -> DataFrame:
        """Raw tags awaiting ingestion, as string columns."""
        schema = "userid string, movieid string, tag_text string, epoch_s string"
        return self._read("tags_csv", schema).withColumnsRenamed(_ID_NAMES)

    @property
    def movie_lines(self) -> DataFrame:
        """Unparsed lines of the source movies CSV."""
        return self._read("movies_csv", _LINES_SCHEMA).withColumnRenamed(
            "line_no", "position"
        )

    @property
    def link_lines(self) -> DataFrame:
        """Unparsed lines of the source links CSV."""
        return self._read("links_csv", _LINES_SCHEMA).withColumnRenamed(
            "line_no", "position"
        )

    @property
    def activity(self) -> FileTopic:
        """The topic of user activity events."""
        return FileTopic(self.spark, self._path("activity_topic"), is_complete=True)

    @property
    def predictions(self) -> FileTopic:
        """The topic of published predictions."""
        return FileTopic(self.spark, self._path("prediction_topic"), is_complete=True)

    @property
    def model(self) -> FactorModel:
        """The saved factor model."""
        users = self._read("user_factors", VECTOR_SCHEMA)
        movies = self._read("movie_factors", VECTOR_SCHEMA)
        return FactorModel(users, movies, self.model_rank)

    @property
    def requests(self) -> DataFrame:
        """Unlabelled user-movie pairs to score."""
        return self._read("score_requests", "user_id bigint, movie_id bigint")

    def outside(self, spec: TableSpec) -> DataFrame:
        """Read the ratings or movies table through a ``Connector``, as an external source."""
        return Connector(
            self.spark, "parquet", {"path": self._path(spec.name)}
        ).read_as(spec)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
