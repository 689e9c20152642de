"""Incremental intake of new extract files.

For deployments that receive extracts continuously: Structured Streaming picks up
newly arrived files and lands them in the raw zone, beside the loads of whole days.
"""
