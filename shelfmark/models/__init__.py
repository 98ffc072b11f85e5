"""Array-backed models and the numerical operations that tasks apply to each Arrow batch."""
