"""Generic DataFrame operations that are independent of the business tables."""
