"""Text preparation for language-model training: cleaning, de-duplication, scoring, packing and archives."""
