"""DataFrame transformations that build the staging views and marts."""
