"""Audio corpus pipelines: decoding, preprocessing, augmentation and spectral feature extraction."""
