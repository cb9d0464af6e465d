"""Skew-tolerant distributed operators that Spark does not provide."""
