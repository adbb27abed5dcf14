"""End-to-end batch jobs that read inputs, write results to a directory and report metrics."""
