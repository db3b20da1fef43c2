"""Batch job entry points. Each job writes its results to an output folder."""
