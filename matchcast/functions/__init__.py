"""Column expressions for feature encoding, date arithmetic and the train/test split."""
