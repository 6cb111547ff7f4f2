"""Spark jobs that build and maintain a retail sales star schema."""
