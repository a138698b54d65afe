"""Models trained on timestamped events: graph scores, predictions, segments and forecasts."""
