"""Reading the input tables and station files, and writing tables and reports."""
