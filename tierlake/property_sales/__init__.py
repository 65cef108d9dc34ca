"""Property transfers: strict parsing of raw lines, and prices per square metre."""
