"""Input tables with declared schemas and output table layouts."""
