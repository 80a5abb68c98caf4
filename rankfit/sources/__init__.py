"""Readers for the project's inputs: text lines, flight records, link lists, training rows."""
