"""Column expressions for the rating scale, the train/test split and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
LIKE_THRESHOLD = 4.0
MAX_RATING = 5.0

SPLIT_SEED = 42
TRAIN_PERCENT = 80


def is_valid_rating(column: str = "rating") -> Column:
    """Check that the rating is within the valid range."""
    return F.col(column).between(MIN_RATING, MAX_RATING)


def is_liked(column: str = "rating") -> Column:
    """Check that the rating is valid and at least ``LIKE_THRESHOLD``."""
    return F.col(column).between(LIKE_THRESHOLD, MAX_RATING)


def half_stars(score: Column) -> Column:
    """Return a score's half-star bucket index. Scores are unclipped, so it can be negative or above 10."""
    return F.floor(score * 2)


def split_bucket(seed: int = SPLIT_SEED) -> Column:
    """Hash ``user_id`` and ``movie_id`` into a bucket from 0 to 99.

    Unlike a random split, this is deterministic across runs, repartitioning and task retries.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), "user_id", "movie_id"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_in_train_split(
    train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> Column:
    """Check whether a user-movie pair belongs to the training set."""
    return split_bucket(seed) < train_percent


def root_mean_square(error: Column) -> Column:
    """Aggregate the non-null errors into an RMSE, or null if there are none."""
    return F.sqrt(F.avg(error * error))
