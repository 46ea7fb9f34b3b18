"""Customer-value analytics on Spark.

``patronage.plans`` holds the jobs (each takes a Spark session and a folder of
input tables); ``patronage.operators`` the DataFrame operators they compose;
``patronage.functions`` shared column and ordering helpers;
``patronage.sources`` readers, sinks and the shared workspace; and
``patronage.streaming`` the incremental jobs.
"""
