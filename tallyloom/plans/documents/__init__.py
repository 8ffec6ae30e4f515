"""Document tokenisation and term feature extraction."""
