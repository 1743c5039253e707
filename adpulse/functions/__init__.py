"""Column-level functions: JSON codecs, time conversion and text normalisation."""
