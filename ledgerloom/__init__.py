"""Financial reporting on Spark: build statements from journal, budget and forecast data."""

__version__ = "0.1.0"
