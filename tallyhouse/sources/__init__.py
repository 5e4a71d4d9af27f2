"""Input table readers and message log decoders."""
