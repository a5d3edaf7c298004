"""Structured Streaming jobs. Each can be stopped at any point and resumed without data loss or duplicates."""
