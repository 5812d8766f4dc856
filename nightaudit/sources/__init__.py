"""Reading the exports with declared schemas, and writing job output."""
