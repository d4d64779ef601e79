"""Incremental jobs. Each run processes the files added since the previous run exactly once, then stops."""
