"""Column expressions shared by the jobs: time parsing, address country, text."""
