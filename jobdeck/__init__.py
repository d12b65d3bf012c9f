"""Run scheduled SQL and Spark jobs and analyse their run history with PySpark."""

__version__ = "0.1.0"
