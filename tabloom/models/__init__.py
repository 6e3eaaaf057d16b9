"""Neural networks in NumPy and their data-parallel training and scoring on Spark."""
