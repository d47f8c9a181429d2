"""Machine learning on tabular data: prepare features, train and compare Spark ML models, and evaluate predictions."""
