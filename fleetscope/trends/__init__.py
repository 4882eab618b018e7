"""Time series analysis: deltas, rates and forecasts from cumulative counters."""
