"""Model training and inference: root tone and chord classification, song transcription and custom models."""
