"""Addiction risk scoring for accounts: labels, the risk model, the scoring history and its reports."""
