"""Tellerstar: a Spark pipeline that turns a bank's raw client and payment exports into a validated star schema."""

__version__ = "0.1.0"
