"""Training, persistence and diagnostics for the win prediction models, using Spark ML."""
