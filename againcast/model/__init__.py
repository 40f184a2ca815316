"""Repeat-purchase random forest: inputs, splits, training, evaluation and the model registry."""
