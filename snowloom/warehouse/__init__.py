"""Core normalization: write, validate and publish the dimension and fact tables."""
