"""Team, event and RSVP analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, and ``operators``
provides domain-agnostic DataFrame transformations. ``plans``, ``streaming`` and ``learning`` use
them to build the batch jobs, streaming jobs and models.
"""
