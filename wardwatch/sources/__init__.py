"""Readers for the monitoring tables, topics and the vitals dataset."""
