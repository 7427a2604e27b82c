"""Layered lakehouse jobs and analytics for question-and-answer community exports, on Spark."""
