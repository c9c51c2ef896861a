"""Fraud detection on activity records, and feeds for external fraud detection services."""
