"""The fitted win model and its batch scoring."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.models.binning import Binning, coalesce_batches
from matchcast.models.settings import BoostingConfig
from matchcast.models.trees import Tree, add_tree_predictions, probability
from matchcast.schemas import DOUBLE
from matchcast.sources.shipping import ship_package

_MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class WinModel:
    """Boosted trees, with the binning and settings used to fit them."""

    binning: Binning
    trees: Sequence[Tree]
    settings: BoostingConfig

    @property
    def features(self) -> Sequence[str]:
        """The model's input columns, in order."""
        return self.binning.features

    def score(self, df: DataFrame, output_col: str = "prob") -> DataFrame:
        """Add each row's win probability. Nulls and unseen categories are scored too."""
        ship_package(df.sparkSession)

        def win_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for bins in coalesce_batches(
                self.binning.bins(batch.flatten()) for batch in batches
            ):
                margin = np.full(bins.shape[1], base_log_odds(self.binning))
                add_tree_predictions(margin, self.trees, bins)
                yield pa.array(probability(margin))

        features = F.struct(*self.binning.columns())
        return df.withColumn(output_col, F.arrow_udf(win_probability, DOUBLE)(features))


def base_log_odds(binning: Binning) -> float:
    """Return the initial boosting margin: the log-odds of the training win rate."""
    win_rate = min(max(binning.overall, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
    return math.log(win_rate / (1 - win_rate))
