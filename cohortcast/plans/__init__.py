"""Batch jobs that connect operators to stored inputs and outputs. Each is safe to rerun after an interruption."""
