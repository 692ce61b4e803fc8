"""The named jobs: each is ``job(spark, tables_dir) -> DataFrame``."""
