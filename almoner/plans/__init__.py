"""Jobs: each reads the raw tables under a folder and returns one result DataFrame."""
