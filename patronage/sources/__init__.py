"""Readers: stored tables, the landing zone, and CSV / JSON batch parsing."""
