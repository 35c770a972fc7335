"""Spark SQL expressions shared by the jobs: business rules and timestamp arithmetic."""
