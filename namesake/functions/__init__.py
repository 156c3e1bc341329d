"""Column expressions over texts, scores, vectors, CSV lines, prompts and replies."""
