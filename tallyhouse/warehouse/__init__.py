"""Jobs that load a persisted star schema and serve reports and forecasts from it."""
