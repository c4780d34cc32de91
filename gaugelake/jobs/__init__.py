"""Batch jobs for reporting, publishing and data lake maintenance."""
