"""Finding and redacting personal data, as column expressions in Spark SQL that need no shuffle.

Loose generators propose overlapping spans (see ``pii_candidates``). Boosted trees score each by its format and context,
the score is calibrated into a probability, and a span is chosen if that reaches the threshold of its kind. Spans of the
four base kinds are always chosen.
"""

import codecs
import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.boosting import BoostingSettings, Forest, fit_forest, sigmoid
from reelwise.llm.columns import bind, constant_array, prefix_scan, sanitize_text
from reelwise.llm.pii_candidates import BASE_GENERATORS, PII_KINDS, candidates, features

_BOOSTING_SETTINGS = BoostingSettings(
    n_trees=50, depth=6, learning_rate=0.3, n_bins=32, feature_share=0.7
)

# One example in so many is held out from the trees, for calibration.
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class Detector:
    """A forest, the line that turns its margins into calibrated log-odds, and a threshold for each of ``KINDS``."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def to_json(self) -> str:
        return json.dumps(
            [
                self.forest.to_json(),
                self.slope,
                self.intercept,
                dict(zip(PII_KINDS, self.thresholds)),
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> "Detector":
        forest, slope, intercept, thresholds = json.loads(text)
        if tuple(thresholds) != PII_KINDS:
            raise ValueError(
                "the detector was fitted for other kinds of span; fit it again"
            )
        return cls(
            Forest.from_json(forest), slope, intercept, tuple(thresholds.values())
        )


def fit_detector(
    examples: DataFrame, precision: float = 0.97, max_candidates: int = 50_000
) -> Detector:
    """Fit a detector on at most ``max_candidates`` of the spans proposed in ``examples``, picked by a hash.

    Examples have a ``text`` and its true ``spans`` of kind, start and end. On held-out examples, each kind gets the
    lowest threshold at which its chosen spans have the wanted ``precision``. A threshold is never below one half.
    """
    found = examples.select(
        F.xxhash64("text").alias("hash"),
        "spans",
        F.explode(candidates(sanitize_text())).alias("one"),
    )
    candidate = F.col("one")
    fold = F.pmod("hash", F.lit(_CALIBRATION_FOLDS))

    def is_marked(span: Column) -> Column:
        same_place = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_place & (span["kind"] == _span_kind(candidate))

    label = F.coalesce(F.exists("spans", is_marked), F.lit(False)).cast("int")
    numbers = F.concat(
        F.array(fold, candidate["generator"], label).cast("array<double>"),
        features(candidate),
    )
    proposed = found.filter(candidate["generator"] >= len(BASE_GENERATORS)).select(
        "hash", numbers.alias("numbers")
    )
    sample = proposed.orderBy("hash", "numbers").limit(max_candidates).collect()
    if not sample:
        raise ValueError("the examples hold nothing that a generator proposes")
    table = np.array([row.numbers for row in sample])
    is_held_out, generators, labels, rows = (
        table[:, 0] == 0,
        table[:, 1],
        table[:, 2],
        table[:, 3:],
    )

    forest = fit_forest(rows[~is_held_out], labels[~is_held_out], _BOOSTING_SETTINGS)
    margins, generators, labels = (
        forest.margins(rows[is_held_out]),
        generators[is_held_out],
        labels[is_held_out],
    )
    slope, intercept = _fit_platt_scaling(margins, labels)
    chances = sigmoid(slope * margins + intercept)
    kinds = [generators == number for number in range(len(PII_KINDS))]
    return Detector(
        forest,
        slope,
        intercept,
        tuple(_select_threshold(chances[own], labels[own], precision) for own in kinds),
    )


def with_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans``: the personal data in the whole text as structs of kind, start, end and probability.

    Places are code points, the end excluded. Spans are ordered by start, then as in ``KINDS``. Base spans all stay,
    even where they overlap. A proposed span is left out if it lies within another; of two on the same characters, the
    likelier stays. A null or empty text has no spans. Each row is judged alone, so repeated rows get the same spans.
    """

    def scored(candidate: Column) -> Column:
        log_odds = (
            detector.slope * detector.forest.margin_column(features(candidate))
            + detector.intercept
        )
        chance = F.when(candidate["generator"] < len(BASE_GENERATORS), 1.0).otherwise(
            1 / (1 + F.exp(-log_odds))
        )
        return F.struct(
            *_fields(candidate, "generator", "start", "end"),
            chance.alias("probability"),
        )

    def is_likely(span: Column) -> Column:
        return (
            span["probability"]
            >= constant_array(detector.thresholds, "double")[span["generator"]]
        )

    def named(span: Column) -> Column:
        return F.struct(
            _span_kind(span).alias("kind"),
            *_fields(span, "start", "end", "probability"),
        )

    likely = F.filter(F.transform(candidates(sanitize_text()), scored), is_likely)
    widest_first = _sort_spans(
        likely, lambda span: [span["start"], -span["end"], -span["probability"]]
    )
    chosen = _sort_spans(
        bind(widest_first, _drop_nested_spans),
        lambda span: [span["start"], span["generator"]],
    )
    return docs.withColumn("spans", F.transform(chosen, named))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace the personal data in ``text`` by marks such as ``[EMAIL]``, and add the ``spans`` that it had.

    Spans that overlap share the mark of the first. A text without spans, null included, stays exactly as it is.
    """
    spans = F.col("spans")

    def rebuilt(state: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            # Four bytes per code point make a cut cost nothing but its copy. Decoding swallows one byte order mark.
            cut = F.substring(state["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), cut), "UTF-32")

        def up_to_mark(span: Column, at: Column) -> Column:
            mark = F.format_string("[%S]", span["kind"])
            done = state["reach"][at]
            return F.when(
                span["start"] >= done, F.concat(stretch(done, span["start"]), mark)
            )

        rest = stretch(
            F.element_at(state["reach"], -1), (F.length(state["wide"]) / 4).cast("int")
        )
        return F.concat_ws("", F.transform(spans, up_to_mark), rest)

    state = F.struct(
        F.encode(sanitize_text(), "UTF-32").alias("wide"),
        prefix_scan(spans["end"], F.greatest).alias("reach"),
    )
    text = F.when(F.size(spans) > 0, bind(state, rebuilt)).otherwise(F.col("text"))
    return with_spans(docs, detector).withColumn("text", text)


def _span_kind(span: Column) -> Column:
    return F.lit(list(PII_KINDS))[span["generator"]]


def _fields(span: Column, *names: str) -> list[Column]:
    return [span[name].alias(name) for name in names]


def _sort_spans(spans: Column, keys: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        spans,
        lambda span: F.struct(F.struct(*keys(span)).alias("keys"), span.alias("span")),
    )
    return F.sort_array(keyed)["span"]


def _drop_nested_spans(ordered: Column) -> Column:
    """The base spans, and those others that end later than all before them."""

    def sticking_out(reach: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, at: (span["generator"] < len(BASE_GENERATORS))
            | (span["end"] > reach[at]),
        )

    return bind(prefix_scan(ordered["end"], F.greatest), sticking_out)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling: a logistic regression on the margins, drawn a little towards leaving them as they are."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    unchanged = np.array([1.0, 0.0])
    line = np.zeros(2)
    for _ in range(30):
        chances = sigmoid(inputs @ line)
        curvature = inputs.T @ (inputs * (chances * (1 - chances))[:, None]) + np.eye(2)
        line -= np.linalg.solve(
            curvature, inputs.T @ (chances - labels) + line - unchanged
        )
    return float(line[0]), float(line[1])


def _select_threshold(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest of 0.50, 0.51 and so on from which the candidates are right often enough; failing that, 1."""
    for percent in range(50, 100):
        chosen = labels[chances >= percent / 100]
        if chosen.sum() >= precision * len(chosen):
            return percent / 100
    return 1.0
