"""Load, validate and analyse a daily feed of small-body close approaches with Spark."""

__version__ = "0.1.0"
