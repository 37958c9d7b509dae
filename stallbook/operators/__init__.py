"""DataFrame transformations used by the jobs. None of them writes to the warehouse."""
