"""Named jobs: each takes ``(spark, base)``, reads the landed tables under ``base`` and returns a DataFrame."""
