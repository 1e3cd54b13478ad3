"""Skew-resistant DataFrame operators that Spark lacks. Task size is independent of group size."""
