"""DataFrame -> DataFrame jobs over calls, model answers and reviews."""
