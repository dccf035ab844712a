"""Reading input tables and downloaded files, and writing outputs."""
