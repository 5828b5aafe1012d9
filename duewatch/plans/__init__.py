"""End-to-end batch jobs that read their inputs and write results to an output directory."""
