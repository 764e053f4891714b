"""Batch jobs and reports over teams, memberships, events and RSVPs.

Each module defines DataFrame transformations, followed by entry points that take
``(spark, data_dir)`` and apply them to a directory of raw tables. Entry points that write tables
also take a ``target`` directory, which defaults to a new one under the cluster's shared directory.
"""
