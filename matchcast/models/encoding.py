"""The features and their category codes, as lists and as the vectors that a forest reads."""

import json
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.encodings import WIN, outcome_label

# A forest rejects missing values. This stands in for them: it is below every real value, also
# of the differences, so that a single split can tell the missing from the known.
MISSING_SENTINEL = -1e12

# Category values are held in the model, and every node of a growing tree has a bin for each.
MAX_CATEGORY_CARDINALITY = 10_000


@dataclass(frozen=True)
class Encoder:
    """The features in order, and the sorted training values of those that are categories."""

    features: tuple[str, ...]
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], categorical: Sequence[str]
    ) -> Self:
        """Learn the categories from training rows. Their codes follow text order, not frequency."""
        values = (
            train.unpivot([], list(categorical), "name", "value").dropna().distinct()
        )
        found = sorted(values.limit(MAX_CATEGORY_CARDINALITY + 1).collect())
        if len(found) > MAX_CATEGORY_CARDINALITY:
            raise ValueError(
                f"{', '.join(categorical)} have too many values to be categories"
            )
        by_name = {
            name: [row.value for row in found if row.name == name]
            for name in categorical
        }
        return cls(tuple(features), by_name)

    def without(self, feature: str) -> "Encoder":
        """The encoder of all other features."""
        return Encoder(
            tuple(name for name in self.features if name != feature),
            {
                name: values
                for name, values in self.categories.items()
                if name != feature
            },
        )

    def with_codes(self, rows: DataFrame) -> DataFrame:
        """Add each category's code, unless it is there; an unseen value gets the next free code."""
        codes = [self._code(name) for name in self.categories]
        if set(codes) <= set(rows.columns):
            return rows
        indexer = StringIndexerModel.from_arrays_of_labels(
            list(self.categories.values()),
            list(self.categories),
            codes,
            handleInvalid="keep",
        )
        return indexer.transform(rows)

    def with_array(self, rows: DataFrame) -> DataFrame:
        """Add ``features`` as a plain array of numbers, in which nulls stay."""
        values = F.expr(f"array({', '.join(self._numbers())})")
        return self._encode(rows, values.alias("features"))

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add ``features`` as a vector whose metadata tells the learners which are categories."""
        filled = ", ".join(
            f"coalesce({number}, {MISSING_SENTINEL}D)" for number in self._numbers()
        )
        vector = array_to_vector(F.expr(f"array({filled})"))
        return self._encode(
            rows, vector.alias("features", metadata={"ml_attr": self._slots()})
        )

    def examples(self, rows: DataFrame) -> DataFrame:
        """What a learner is fitted on: the vector, and a label of 1 for a win, else 0."""
        return self.with_vector(rows).selectExpr(
            "features", f"double(label = '{WIN}') AS label"
        )

    def _slots(self) -> dict:
        kinds = defaultdict(list)
        for slot, name in enumerate(self.features):
            if name in self.categories:
                kinds["nominal"].append(
                    {"idx": slot, "num_vals": len(self.categories[name]) + 1}
                )
            else:
                kinds["numeric"].append({"idx": slot})
        return {"attrs": kinds, "num_attrs": len(self.features)}

    def _numbers(self) -> list[str]:
        columns = [
            self._code(name) if name in self.categories else name
            for name in self.features
        ]
        return [f"double(`{name}`)" for name in columns]

    def _code(self, name: str) -> str:
        """A code column is named after its values, so no encoder mistakes another's for its own."""
        return f"{name}_code_{zlib.crc32(json.dumps(self.categories[name]).encode())}"

    def _encode(self, rows: DataFrame, features: Column) -> DataFrame:
        return (
            self.with_codes(rows)
            .select("*", features)
            .selectExpr(*rows.columns, "features")
        )


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest together with the encoding that it was fitted on."""

    encoder: Encoder
    trees: ProbabilisticClassificationModel

    def score(self, rows: DataFrame, name: str = "prob") -> DataFrame:
        """Add each row's probability of a win. Nulls and unseen categories are scored too."""
        scored = self.trees.transform(self.encoder.with_vector(rows))
        scored = scored.withColumn(name, vector_to_array(F.col("probability"))[1])
        return scored.drop("features", "rawPrediction", "probability", "prediction")


def prediction(prob: str = "prob") -> Column:
    """The label that a row's probability of a win predicts."""
    return outcome_label(F.col(prob) > 0.5)


def count_correct(prob: str = "prob") -> Column:
    """The aggregate number of scored rows whose prediction equals their label."""
    return F.count_if(prediction(prob) == F.col("label"))
