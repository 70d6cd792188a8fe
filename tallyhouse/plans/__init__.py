"""Batch jobs and reports. They take DataFrames or tables and return exact decimals."""
