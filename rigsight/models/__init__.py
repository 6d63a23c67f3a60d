"""One-step-ahead forecasting models: per-sensor linear models and random forests, and one recurrent network."""
