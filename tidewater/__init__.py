"""tidewater: Spark-native analytics for flight, post, stream, price and census data.

Every operator is a plain function from DataFrame (or Column) to DataFrame (or Column),
built on Spark SQL, MLlib and Structured Streaming, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
