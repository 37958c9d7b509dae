"""Reports and analyses on top of the warehouse, implemented as DataFrame transformations."""
