"""Structured Streaming jobs: KPIs, monthly and category sales, latest forecasts, ingestion."""
