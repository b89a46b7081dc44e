"""Composed jobs over a folder of landed tables.

Every job here takes a session and the folder holding the landed tables
(``<base_dir>/<table>.parquet``) plus its own parameters, and returns a
DataFrame; nothing is collected.  Jobs that maintain tables also have a
``run_*`` form that writes them idempotently.
"""
