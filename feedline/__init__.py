"""feedline: composable PySpark operators and jobs for case-feed ingestion.

Topics are decoded, filtered, enriched and landed as Parquet; landed files are
converted to columnar formats; keyed tables are upserted; object sets are listed,
planned and copied on executors.  Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch and streaming input.
"""

__version__ = "0.1.0"
