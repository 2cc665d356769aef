"""Reports and jobs over the ride schema, one function per report."""
