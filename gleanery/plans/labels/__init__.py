"""Label processing for chord recordings: matching, validation, encoding, class balancing and dataset splits."""
