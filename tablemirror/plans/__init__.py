"""Whole jobs composed from operators: replication runs and the student snapshot."""
