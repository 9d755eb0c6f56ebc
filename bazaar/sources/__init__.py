"""Readers for the order tables and CSV inputs, and writers for tables and reports."""
