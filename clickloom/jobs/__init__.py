"""End-to-end jobs that read click files and write score files."""
