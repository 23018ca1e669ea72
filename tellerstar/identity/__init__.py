"""Identity resolution: find client records that belong to the same person or household."""
