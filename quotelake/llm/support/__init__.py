"""Shared utilities for corpus operators: array kernels, tokenization and skew handling."""
