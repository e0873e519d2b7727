"""Predefined queries that take a SparkSession and a source directory and return a DataFrame.

Given a directory of extracts, a query cleans and builds its inputs without needing stored tables.
Queries that run a job write to a new lake in scratch space and read their result back from it.
Question, report and estimate queries also accept a lake root, in which case they read its stored
tables. Amounts keep exact precision until they are cast to double in the final result.
"""
