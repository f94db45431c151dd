"""Spark pipelines that build and publish sorted schedules from manually edited sheets of weekly meetings."""

__version__ = "0.1.0"
