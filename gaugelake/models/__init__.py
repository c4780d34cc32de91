"""Models learned from readings: baselines, daily cycles, clusters, thresholds, forecasts."""
