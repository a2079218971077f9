"""The jobs: each module builds its reports from the input tables and offers
a ``<name>_job(spark, root)`` entry point with the standard run's parameters."""
