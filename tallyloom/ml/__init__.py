"""Feature engineering, models and evaluation. Training uses Spark ML; splits and samples are reproducible."""
