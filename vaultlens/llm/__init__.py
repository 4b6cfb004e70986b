"""Training-data operators: language, duplicates, decontamination, PII, mixing, archives, search."""
