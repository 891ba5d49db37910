"""Structured Streaming jobs: marts kept current and the workbook inbox."""
