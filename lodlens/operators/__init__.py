"""Operators: functions from triples DataFrames to result DataFrames."""
