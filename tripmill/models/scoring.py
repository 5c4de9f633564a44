"""Model evaluation on held-out trips."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tripmill.operators.evaluation import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions and named scores; a score is None if no rows could be evaluated."""

    predictions: DataFrame
    scores: dict[str, float | None]


def evaluate(model_name: str, predictions: DataFrame, **scores: Column) -> Evaluation:
    """Materialize the predictions, compute their scores in the same pass and log the scores."""
    evaluation = Evaluation(*materialize_with_metrics(predictions, **scores))
    log.info("%s on held-out data: %s", model_name, evaluation.scores)
    return evaluation
