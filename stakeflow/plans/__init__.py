"""Multi-step jobs: the workbook-to-mart refresh."""
