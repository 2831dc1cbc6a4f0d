"""The well catalog, requests against it and production forecasts."""
