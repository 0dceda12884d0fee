"""Complete jobs: read the input tables from a folder and return a result DataFrame."""
