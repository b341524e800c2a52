"""Data tests on the models, the rows that fail them, and comparisons between builds."""
