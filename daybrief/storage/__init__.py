"""Parquet write strategies that stay correct across job reruns, interruptions and executor loss."""
