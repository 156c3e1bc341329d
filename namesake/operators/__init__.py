"""DataFrame transformations used to build plans, streams and jobs."""
