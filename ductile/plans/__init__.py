"""End-to-end jobs built from the operators.

Each module covers one subject (economies, taxi trips, weather, forum posts,
ratings, tweets, profiling, incidents, listings, school-bus routes and stored
web pages). Functions named after a job take ``(spark, folder)``, read the
tables they need from ``folder`` and return a lazy ``DataFrame``; the
building blocks they compose take and return DataFrames.
"""
