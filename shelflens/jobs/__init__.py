"""Schedulable pipeline jobs. Each reads persisted inputs, writes its outputs, and is safe to rerun."""
