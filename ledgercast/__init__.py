"""Cash-flow features, forecasts and credit decisions from bank transactions, built on Spark."""
