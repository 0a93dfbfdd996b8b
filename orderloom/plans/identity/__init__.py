"""Identity resolution: find customer accounts that belong to the same person."""
