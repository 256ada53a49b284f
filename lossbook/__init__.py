"""Expected credit loss for a retail loan book, on Spark.

Package layers, from lowest to highest:

* ``functions``: business rules as column expressions.
* ``sources``: schemas, readers and persisted tables.
* ``operators``: DataFrame transformations.
* ``models``: probability of default (PD) models.
* ``plans``: batch jobs that read inputs and publish tables.
* ``streaming``: jobs that incrementally update tables from the message feeds.
* ``queries``: predefined analyses, each taking a SparkSession and a data directory.
"""
