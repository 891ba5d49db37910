"""DataFrame-to-DataFrame operators: allocation, marts, checks, reports,
consortia, approximate aggregates and cleaning."""
