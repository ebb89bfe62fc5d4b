"""End-to-end batch jobs that read input tables and write their results to an output folder."""
