"""The monthly macro table and the staff forecasts used as its controls."""
