"""Jobs: named pipelines over a folder of tables, each returning a DataFrame."""
