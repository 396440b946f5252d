"""Column functions: chunking, the lexicon scorer, signed scores, text
normalisation and box statistics."""
