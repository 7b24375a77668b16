"""Generic distributed operators that Spark does not provide, with no review-specific logic."""
