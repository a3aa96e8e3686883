"""Batch jobs that connect operators to sinks. Each is safe to rerun after an interruption."""
