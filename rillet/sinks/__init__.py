"""Delivery of DataFrames and streams to external stores."""
