"""End-to-end jobs composed from the operators.

Each job takes a SparkSession and the directory of its input tables, and returns a DataFrame. Jobs that also
write tables take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
