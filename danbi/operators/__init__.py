"""DataFrame operators: conform, merge, select, report, quality and forecast."""
