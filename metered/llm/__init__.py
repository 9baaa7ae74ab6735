"""Jobs that prepare text for training language models: deduplication,
decontamination, filtering, scoring, mixing and token output."""
