"""Match ingestion, pre-game features and win prediction for a 5v5 game, built on Spark."""

__version__ = "0.1.0"
