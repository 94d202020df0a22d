"""Inputs and outputs: tables, edge lists, delimited text, stages, catalog."""
