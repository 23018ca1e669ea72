"""Models trained on the star schema. Each uses all eligible rows, aggregated in Spark before fitting."""
