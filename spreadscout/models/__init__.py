"""Models fitted on market data: forecasts, fill probabilities, segments and anomaly scores."""
