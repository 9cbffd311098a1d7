"""Statistical and machine learning models: sentiment, verdict classifiers and time series."""
