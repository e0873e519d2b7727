"""DataFrame transformations that clean the sources and build and merge the star schema."""
