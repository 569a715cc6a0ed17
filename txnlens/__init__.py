"""Cleaning, customer segmentation and sales reporting for retail exports on Spark."""

__version__ = "0.1.0"
