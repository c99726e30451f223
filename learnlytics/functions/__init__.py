"""Column expressions shared by the jobs: UTC calendar parts, text cleanup,
test statistics and the common cleaning steps of the raw tables."""
