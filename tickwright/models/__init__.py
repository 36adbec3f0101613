"""Models fitted to ticks and bars: forecasts, volatility, factors, regimes and anomalies."""
