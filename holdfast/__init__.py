"""Subscription churn analytics on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

``functions``  column expressions
``sources``    table schemas, readers and writers
``operators``  DataFrame transformations
``models``     models and other estimators fitted to data
``plans``      batch jobs that take a session and a data directory
``streaming``  jobs that incrementally update a table as files arrive
``llm``        text corpus preparation for training; no other layer depends on it
"""

__version__ = "0.1.0"
