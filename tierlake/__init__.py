"""Batch and streaming analytics on PySpark using a medallion architecture.

Raw files (bronze) are cleaned into typed Parquet tables (silver), from which results are published
(gold). The domain packages contain the jobs and analyses; ``functions``, ``operators``,
``sources``, ``plans`` and ``streaming`` provide their shared building blocks.
"""

__version__ = "0.2.0"
