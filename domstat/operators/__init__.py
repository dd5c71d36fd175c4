"""DataFrame-to-DataFrame transformations of registry data."""
