"""Estimator and Model wrappers for using the recommender in ``pyspark.ml`` pipelines, evaluators and tuners."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from reelwise.functions.ratings import is_valid_rating
from reelwise.model.als import train
from reelwise.model.factors import FactorModel
from reelwise.model.settings import QUICK_SETTINGS, AlsSettings
from reelwise.sources.models import ModelStore


class Recommender(
    Estimator,
    HasMaxIter,
    HasRegParam,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that fits a factor model to ``user_id``, ``movie_id`` and ``rating``, ignoring invalid ratings.

    Supports the params ``rank``, ``maxIter``, ``regParam`` and ``seed``.
    """

    rank = Param(
        Params._dummy(),
        "rank",
        "the number of values in each vector",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            rank=QUICK_SETTINGS.rank,
            maxIter=QUICK_SETTINGS.iterations,
            regParam=QUICK_SETTINGS.regularisation,
            seed=QUICK_SETTINGS.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "RecommenderModel":
        settings = AlsSettings(
            self.getOrDefault(self.rank),
            self.getMaxIter(),
            self.getRegParam(),
            seed=self.getSeed(),
        )
        return RecommenderModel(train(dataset.filter(is_valid_rating()), settings))


class RecommenderModel(Model, MLReadable, MLWritable):
    """Fitted model that adds a ``prediction`` column to user-movie pairs. Supports pipeline persistence."""

    def __init__(self, factors: FactorModel):
        super().__init__()
        self.factors = factors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.factors.predict(dataset)

    def write(self) -> MLWriter:
        return _RecommenderModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _RecommenderModelReader()


class _RecommenderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        ModelStore(self.sparkSession, f"{path}/factors").save(self.instance.factors)
        super().saveImpl(path)


class _RecommenderModelReader(MLReader):
    def load(self, path: str) -> RecommenderModel:
        return RecommenderModel(ModelStore(self.sparkSession, f"{path}/factors").load())
