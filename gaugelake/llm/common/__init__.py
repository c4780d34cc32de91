"""Shared helpers for corpus operators: columns, text buffers and executor-side processing."""
