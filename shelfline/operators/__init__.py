"""DataFrame operators: page passes, captures, links, runs and legacy bronze files."""
