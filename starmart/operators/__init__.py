"""DataFrame transforms.  Each takes DataFrames (and column names or parameters) and returns a
lazy DataFrame, so callers can compose them and Catalyst can optimize across them."""
