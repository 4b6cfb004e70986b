"""Batch jobs built from the operators, one module per question."""
