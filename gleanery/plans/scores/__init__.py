"""Predictions, tone changes and evaluation metrics from a tone classifier's stored per-second logits."""
