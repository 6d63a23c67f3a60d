"""Analytics for fleets of gas-sensor rigs, from raw run logs to forecasts, on Apache Spark."""

__version__ = "0.1.0"
