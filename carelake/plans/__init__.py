"""Jobs: entry points that read a raw-layer folder and return or store results."""
