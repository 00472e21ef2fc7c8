"""Training-data preparation: filters, deduplication, mixing, sharding and archives.

Each module holds one operator with a general interface and one job of the
form ``job(spark, data_dir) -> DataFrame`` that applies it to a whole table.
Nothing else in the library imports this subpackage.
"""
