"""End-to-end jobs over a folder of the platform's tables.

Each job takes ``(spark, tables_dir)`` and returns the DataFrame it
publishes; the ``publish_*`` functions write them. Parameters that the
reports are defined with (dates, seeds, salts) are keyword arguments.
"""
