"""Jobs of the lake.  Each job takes a ``SparkSession`` and the folder holding
the raw tables (``film_credits``, ``series_credits``, ``lookup_replies``,
``envelope_files``), plus its own parameters, and returns a DataFrame."""
