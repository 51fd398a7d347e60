"""DataFrame transformations used to build the load pipelines."""
