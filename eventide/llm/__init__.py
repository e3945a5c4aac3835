"""Training-data operators: quality, toxicity, near duplicates, decontamination, token counts,
text extraction, secrets, packing and language-model scores over document tables."""
