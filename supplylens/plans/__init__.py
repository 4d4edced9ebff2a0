"""End-to-end jobs: the weekly run and one job per analysis over a folder of tables."""
