"""Generic DataFrame operators that Spark does not provide, with no banking-specific logic."""
