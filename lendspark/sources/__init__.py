"""Readers of the raw tables, CSV landing files, and the table store the jobs write to."""
