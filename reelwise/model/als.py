"""Factor model training with alternating least squares (ALS).

Implements Zhou et al., "Large-scale parallel collaborative filtering for the Netflix Prize" (2008).
MLlib's implementation only supports 32-bit ids, cannot warm-start from existing vectors, and processes
all ratings for a movie in a single task.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict
from functools import reduce
from itertools import batched, groupby
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.model.factors import FactorModel
from reelwise.model.settings import QUICK_SETTINGS, AlsSettings, FitSpec
from reelwise.model.steps import JoinSteps, ScanSteps
from reelwise.operators.sizing import collect_if_small
from reelwise.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

# Maximum number of moment values per task across all movies: 128 MB, or 138,000 movies at rank 10.
MAX_TASK_MOMENTS = 1 << 24

_INIT_NOISE_SCALE = 0.1


def _to_single_precision(vectors: DataFrame) -> DataFrame:
    """Cast solved vectors to single precision, the storage format for models."""
    return vectors.select(
        "fit", "id", "n_ratings", F.col("features").cast("array<float>")
    )


class AlsTrainer:
    """Context manager that prepares ratings once for all ``fits``. Fitted models remain valid after it exits.

    ``ratings`` must have one non-null ``rating`` per (``user_id``, ``movie_id``) pair and may include a
    ``fold`` column. Movie vectors are broadcast if small enough and joined otherwise.
    All iteration inputs are stored in the shared checkpoint folder, so losing an executor only requires
    rerunning its tasks for the current iteration.
    """

    def __init__(
        self,
        ratings: DataFrame,
        fits: Sequence[FitSpec],
        max_task_moments: int = MAX_TASK_MOMENTS,
    ):
        self._spark = ratings.sparkSession
        self.fits = dict(enumerate(fits))
        fold_expr = (
            "smallint(fold) as fold"
            if "fold" in ratings.columns
            else "smallint(0) as fold"
        )
        ratings = ratings.selectExpr(
            "bigint(user_id)", "bigint(movie_id)", "float(rating)", fold_expr
        )
        means = F.array(*(F.avg(F.when(fit.sees(), fit.rating())) for fit in fits))
        movie_means = ratings.groupBy(F.col("movie_id").alias("id")).agg(
            means.alias("means")
        )
        max_movies = (
            max_task_moments // (max(fit.settings.rank for fit in fits) + 1) ** 2
        )
        collected_movies = collect_if_small(movie_means, max_movies)

        with ExitStack() as resources:
            scratch = resources.enter_context(ScratchFolder(self._spark, "training"))
            if collected_movies is None:
                self.steps = JoinSteps(ratings, scratch)
                self._rated = scratch.keep(movie_means)
                self._fits_at_once = 1
            else:
                self.steps = ScanSteps(
                    ratings, collected_movies["id"].to_numpy(), scratch, resources
                )
                self._rated = self._spark.createDataFrame(collected_movies)
                self._fits_at_once = max(1, max_movies // max(1, len(collected_movies)))
            self._resources = resources.pop_all()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._resources.close()

    def run(
        self, output_folder: ScratchFolder, start: FactorModel | None = None
    ) -> list[FactorModel]:
        """Train one model per fit, batching as many per pass over the ratings as the task memory limit allows.

        Movies are warm-started from their vectors in ``start`` where available. The learned vectors include
        ``n_ratings`` and are written to ``output_folder``.
        """
        if start and any(fit.settings.rank != start.rank for fit in self.fits.values()):
            raise ValueError(
                f"a model of rank {start.rank} can only be trained further at that rank"
            )
        models = []
        for iterations, fit_group in groupby(
            self.fits.items(), key=lambda item: item[1].settings.iterations
        ):
            for fit_batch in map(dict, batched(fit_group, self._fits_at_once)):
                movies = reduce(
                    DataFrame.unionByName,
                    (self._first_movies(fit_id, start) for fit_id in fit_batch),
                )
                for iteration in range(iterations):
                    movies = self.steps.step(movies, fit_batch).next_movies()
                    log.info(
                        "iteration %d of %d for %d model(s)",
                        iteration + 1,
                        iterations,
                        len(fit_batch),
                    )
                models += self.finish(movies, fit_batch, output_folder)
        return models

    def finish(
        self,
        movies: DataFrame,
        fits: Mapping[int, FitSpec],
        output_folder: ScratchFolder,
    ) -> list[FactorModel]:
        """Solve the user vectors for the given movie vectors and return one model per fit."""
        movies = output_folder.keep(_to_single_precision(movies))
        # Solve users for all fits in one pass, then partition the output by fit so each model reads only its own files.
        users = output_folder.keep(
            _to_single_precision(self.steps.step(movies, fits).users()),
            split_by="fit" if len(fits) > 1 else None,
        )

        def build_model(fit_id: int, settings: AlsSettings) -> FactorModel:
            factors = (
                vectors.filter(F.col("fit") == fit_id).drop("fit")
                for vectors in (users, movies)
            )
            return FactorModel(*factors, settings.rank, training=asdict(settings))

        return [build_model(fit_id, fit.settings) for fit_id, fit in fits.items()]

    def _first_movies(self, fit_id: int, start: FactorModel | None) -> DataFrame:
        """Initialize movie vectors, reusing those in ``start`` where available.

        New vectors consist of the mean rating followed by near-zero noise derived from the id and seed.
        """
        settings = self.fits[fit_id].settings
        noise = [
            f"xxhash64(id, {settings.seed}, {i}) / {2.0**63}D * {_INIT_NOISE_SCALE}D"
            for i in range(1, settings.rank)
        ]
        features = F.expr("array({})".format(", ".join([f"means[{fit_id}]", *noise])))
        rated_movies = self._rated.filter(F.col("means")[fit_id].isNotNull())
        if start:
            features = F.coalesce("features", features)
            rated_movies = rated_movies.join(start.movies, "id", "left")
        return rated_movies.select(
            F.lit(fit_id).alias("fit"), "id", features.alias("features")
        )


def train(
    ratings: DataFrame,
    settings: AlsSettings = QUICK_SETTINGS,
    output_folder: ScratchFolder | None = None,
    start: FactorModel | None = None,
) -> FactorModel:
    """Train a single model. Ratings must be non-null and unique by user and movie.

    The model's vectors remain available for the lifetime of ``output_folder``, or of the application if omitted.
    """
    with AlsTrainer(ratings, [FitSpec(settings)]) as trainer:
        return trainer.run(
            output_folder or ScratchFolder(ratings.sparkSession, "model"), start
        )[0]
