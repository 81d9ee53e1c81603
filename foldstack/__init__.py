"""Feature engineering, cross-validation and model stacking on Apache Spark."""
