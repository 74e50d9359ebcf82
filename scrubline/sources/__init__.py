"""Readers and writers: input tables, CSV lines and files, JDBC, API responses and HTML links."""
