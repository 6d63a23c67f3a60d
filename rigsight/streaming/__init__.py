"""Tables updated by Structured Streaming as readings, log lines and forecasts arrive."""
