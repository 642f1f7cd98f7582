"""Load, audit and analyse monthly health-care attendance records on Spark."""

__version__ = "0.1.0"
