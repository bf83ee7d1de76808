"""End-to-end jobs. Each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the shipped
defaults; see ``README.md`` for the catalogue.
"""
