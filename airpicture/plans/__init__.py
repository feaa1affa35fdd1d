"""End-to-end jobs: read the input tables from a folder, run, write results."""
