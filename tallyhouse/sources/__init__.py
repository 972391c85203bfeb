"""Readers for the input tables, workbooks and raw email."""
