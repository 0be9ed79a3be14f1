"""Jobs that load and refresh the warehouse, from source files to stored reports."""
