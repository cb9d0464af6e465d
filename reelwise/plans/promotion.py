"""Champion/challenger evaluation to decide whether a retrained model should replace the saved one."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_in_train_split, is_valid_rating
from reelwise.model.factors import FactorModel
from reelwise.model.settings import AlsSettings
from reelwise.operators.keyed import flag_matches
from reelwise.plans.evaluation import compare_model_rmse
from reelwise.plans.training import fold_in, mean_rating, retrain_with_warm_start
from reelwise.sources.scratch import ScratchFolder
from reelwise.sources.tables import RATINGS


class PromotionResult(NamedTuple):
    """The selected model, both hold-out RMSEs, whether the challenger was promoted, and the materialized ratings."""

    model: FactorModel
    new_rmse: float | None
    saved_rmse: float | None
    promoted: bool
    ratings: DataFrame


def train_and_evaluate_challenger(
    saved_model: FactorModel,
    ratings: DataFrame,
    changed_pairs: DataFrame,
    settings: AlsSettings,
    scratch: ScratchFolder,
) -> PromotionResult:
    """Warm-start a challenger from the saved model and compare both on a held-out 20% of ``changed_pairs``.

    Pairs that a model cannot score fall back to the mean rating, so wider user coverage is an advantage. Training is
    skipped if the hold-out set is empty. The selected model retains every id of the saved model, and any users still
    missing are folded in. The result is only valid for the lifetime of ``scratch``.
    """
    key_cols = list(RATINGS.key)
    held_out_keys = scratch.keep(
        changed_pairs.select(key_cols).distinct().filter(~is_in_train_split())
    )
    flagged = scratch.keep(
        flag_matches(ratings.select(*key_cols, "rating"), held_out_keys, "is_contested")
    )
    training, held_out = (
        flagged.filter(is_valid_rating() & (F.col("is_contested") == is_held_out))
        for is_held_out in (False, True)
    )

    best_model = saved_model
    new_rmse = None
    saved_rmse = None
    if not held_out.isEmpty():
        challenger = retrain_with_warm_start(saved_model, training, settings, scratch)
        new_rmse, saved_rmse = compare_model_rmse(
            challenger, saved_model, held_out, mean_rating(training)
        ).first()
        if None not in (new_rmse, saved_rmse) and new_rmse < saved_rmse:
            best_model = challenger.noting(holdout_rmse=new_rmse)
    extended_model, _ = fold_in(
        best_model, flagged, "user", settings.regularisation, scratch
    )
    return PromotionResult(
        extended_model, new_rmse, saved_rmse, best_model is not saved_model, flagged
    )
