"""Jobs that read, validate, clean and profile exported sheets without loading them."""
