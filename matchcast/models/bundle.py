"""Save and load model bundles, which hold all scoring artifacts in one directory.

Each save writes a new subdirectory, then publishes a manifest that points to it and holds the
feature metadata. Saving again replaces the bundle atomically, even with concurrent readers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from matchcast.models import trees
from matchcast.models.binning import Binning
from matchcast.models.settings import BoostingConfig
from matchcast.models.win_model import WinModel
from matchcast.operators.joins import Bounded
from matchcast.schemas import DOUBLE, STRING, record
from matchcast.sources.files import HadoopDirectory, ManifestLog, generate_unique_name

_CHAMPION_RATES_SCHEMA = record(champion_id=STRING, champ_wr=DOUBLE)


@dataclass(frozen=True)
class ModelBundle:
    """A boosted model and the champion rates that it was trained with.

    ``trained_on`` gives the version of each table, if the model was trained on a store.
    """

    model: WinModel
    rates: Bounded
    trained_on: Mapping[str, int] = field(default_factory=dict)

    @property
    def max_rounds(self) -> int:
        """The configured maximum number of boosting rounds."""
        return self.model.settings.max_rounds

    @property
    def rounds(self) -> int:
        """The number of boosting rounds that were kept."""
        return len(self.model.trees)


def save_bundle(bundle: ModelBundle, bundle_dir: str) -> None:
    """Write the model, its ordered feature names, its categories and the champion rates."""
    spark = bundle.rates.rows.sparkSession
    model = bundle.model
    subdir = generate_unique_name("bundle")
    artifact_dir = HadoopDirectory(spark, f"{bundle_dir}/{subdir}")
    artifact_dir.create_file("trees.parquet", trees.to_parquet(model.trees))
    bundle.rates.rows.write.parquet(artifact_dir.child("champion_rates"))
    extra_metadata = {
        "files": subdir,
        "binning": asdict(model.binning),
        "settings": asdict(model.settings),
        "n_rates": bundle.rates.at_most,
        "trained_on": dict(bundle.trained_on),
    }
    save_metadata(
        spark, bundle_dir, model.features, list(model.binning.shares), **extra_metadata
    )


def load_bundle(spark: SparkSession, bundle_dir: str) -> ModelBundle:
    """Load the latest bundle from ``bundle_dir``. No training data is needed."""
    metadata = load_metadata(spark, bundle_dir)
    if "binning" not in metadata:
        raise ValueError(
            f"{bundle_dir} holds a model of an older format; train it again"
        )
    artifact_dir = HadoopDirectory(spark, f"{bundle_dir}/{metadata['files']}")
    fitted_trees = tuple(trees.from_parquet(artifact_dir.read_file("trees.parquet")))
    binning = Binning(**metadata["binning"]).only(metadata["feature_columns"])
    model = WinModel(binning, fitted_trees, BoostingConfig(**metadata["settings"]))
    rates_df = spark.read.schema(_CHAMPION_RATES_SCHEMA).parquet(
        artifact_dir.child("champion_rates")
    )
    return ModelBundle(
        model, Bounded(rates_df, metadata["n_rates"]), metadata["trained_on"]
    )


def save_metadata(
    spark: SparkSession,
    bundle_dir: str,
    feature_columns: Sequence[str],
    cat_features: Sequence[str],
    **extra_metadata,
) -> None:
    """Publish a manifest listing the ordered feature columns and which of them are categorical."""
    manifests = ManifestLog(spark, bundle_dir)
    metadata = {
        "feature_columns": list(feature_columns),
        "cat_features": list(cat_features),
    }
    manifests.publish({**metadata, **extra_metadata}, after=manifests.newest())


def load_metadata(spark: SparkSession, bundle_dir: str) -> dict:
    """Load the latest manifest that :func:`save_metadata` wrote to ``bundle_dir``."""
    metadata = ManifestLog(spark, bundle_dir).newest()
    if metadata is None:
        raise FileNotFoundError(f"no model has been saved in {bundle_dir}")
    return metadata
