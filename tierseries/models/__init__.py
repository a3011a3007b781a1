"""Models fitted to the readings: baselines, offsets, gap interpolation and forecasts."""
