"""Analyses composed from the operators, and the job that runs them all."""
