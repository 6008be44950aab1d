"""Core ETL job: stage the source feeds, build the star schema and generate the report."""
