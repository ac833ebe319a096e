"""Batch jobs. Each writes its results to the given paths and is safe to rerun if interrupted."""
