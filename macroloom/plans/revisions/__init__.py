"""Forecast revisions and forecast errors from quarterly surveys."""
