"""Models trained on the lake: forecasts, clusters, anomaly scores and market regimes."""
