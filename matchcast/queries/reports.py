"""Data quality audits and match balance reports for the store."""

from pyspark.sql import DataFrame, SparkSession

from matchcast.functions.splits import TRAIN
from matchcast.plans import audits, features, match_reports, matchups, model_data
from matchcast.queries.serving import serving_features
from matchcast.sources.dataset import Dataset


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned records and malformed matches in the store."""
    data = Dataset(spark, data_dir)
    return audits.audit_store_integrity(data.players, data.history())


def rank_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per patch where using the latest snapshot would leak a future rank."""
    return audits.audit_rank_leakage(Dataset(spark, data_dir).history())


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for each column of the training table."""
    return audits.summarize_incomplete_rows(
        features.build_training_table(Dataset(spark, data_dir).history())
    )


def train_serve_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric feature between the training set and live games."""
    model_df = model_data.model_dataset(Dataset(spark, data_dir).history())
    numeric_columns = [
        name for name in model_data.FEATURES if name not in model_data.CATEGORICAL
    ]
    train_df = model_df.filter(f"split = '{TRAIN}'")
    return audits.compute_feature_drift(
        train_df, serving_features(spark, data_dir), numeric_columns
    )


def team_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean league points, rank and recent win rate per match and team."""
    return match_reports.compute_team_means(Dataset(spark, data_dir).history())


def match_side_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match with the blue and red team averages and the outcome."""
    return match_reports.compute_match_side_means(Dataset(spark, data_dir).history())


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each single-feature baseline on the train and test splits."""
    model_df = model_data.model_dataset(Dataset(spark, data_dir).history())
    return match_reports.compute_baseline_accuracy(model_df)


def win_rate_by_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blue team's win rate, bucketed by its lead in mean rank."""
    return match_reports.compute_win_rate_by_rank_gap(
        Dataset(spark, data_dir).history()
    )


def approx_side_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the feature differences between teams, per patch."""
    return match_reports.estimate_side_gap_quantiles(Dataset(spark, data_dir).history())


def champion_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates for each champion pair as allies, enemies and lane opponents."""
    return matchups.compute_champion_matchups(Dataset(spark, data_dir).participants)
