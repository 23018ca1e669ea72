"""Skew-tolerant DataFrame operators that give exact results and keep partitions balanced despite hot keys."""
