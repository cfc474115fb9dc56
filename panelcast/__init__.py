"""panelcast: cleaning, profiling, feature building and month-by-month forecasting
of entity-by-month panels (such as payment volume per merchant) as Spark DataFrame jobs."""

__version__ = "0.2.0"
