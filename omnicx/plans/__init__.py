"""Plans: feature tables, pipelines, data sets and experiments composed from operators."""
