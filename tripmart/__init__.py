"""A travel booking warehouse on Spark: staging, customer history, a star schema and its reports."""
