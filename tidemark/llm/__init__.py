"""Jobs that prepare text for training language models: clean, de-duplicate, scan and pack."""
