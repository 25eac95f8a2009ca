"""danbi: a PySpark sales and weather dashboard engine.

Order rows are merged with a product master, filtered on category, region and
delivery status, and summarised into KPIs and grouped reports; stored weather
forecast responses become labelled current conditions and hourly series.
Operators are plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions, so Catalyst plans every step.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
