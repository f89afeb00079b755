"""Readers: stored tables, landing CSV exports and spreadsheet workbooks."""
