"""Built-in reports and jobs that run against an input data directory.

Each public function takes a SparkSession and the directory, and returns a DataFrame. Functions that
write tables also accept a warehouse ``root``, and fall back to scratch storage if it is omitted.
"""
