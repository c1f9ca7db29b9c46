"""Readers for delivered data: notice log, landed lines, sheet grids and delimited text."""
